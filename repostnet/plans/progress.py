"""Progress tracking for resuming interrupted multi-stage jobs."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from repostnet.scratch import remove_owned_folder, get_checkpoint_folder
from repostnet.sources import files

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track a run's completed stages using marker files under ``<output>/_progress``.

    The previous run is resumed if it was interrupted before ``finish`` and its inputs and
    ``settings`` are unchanged. Otherwise, or if ``fresh`` is set, a new run executes every stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_paths: Sequence[str],
        output: str,
        settings: str = "",
        fresh: bool = False,
    ):
        files.validate_paths(spark, input_paths, output)
        self._spark = spark
        progress_dir = f"{output}/_progress"
        signature = _digest(
            [files.describe(spark, path) for path in input_paths], settings
        )
        runs = files.list_names(spark, progress_dir)
        was_interrupted = bool(runs) and not files.exists(
            spark, f"{progress_dir}/{runs[-1]}/finished"
        )
        self._is_resumed = (
            was_interrupted and not fresh and runs[-1].endswith(signature)
        )
        if self._is_resumed:
            self._folder = f"{progress_dir}/{runs[-1]}"
        else:
            self._folder = f"{progress_dir}/{len(runs):06d}-{signature}"
            files.touch(spark, f"{self._folder}/started")

    @property
    def work_dir(self) -> str:
        """This run's directory in the shared checkpoint folder, stable across restarts."""
        run_id = _digest(files.describe(self._spark, f"{self._folder}/started"))
        return f"{get_checkpoint_folder(self._spark)}/repostnet-progress-{run_id}"

    def stage(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless this run has already completed the stage."""
        marker = f"{self._folder}/{name}.done"
        if files.exists(self._spark, marker):
            log.info("stage %s was finished before the stop", name)
            return
        log.info("running stage %s", name)
        action()
        files.touch(self._spark, marker)

    def finish(self) -> None:
        """Mark the run as finished so that the next one starts from scratch.

        Also deletes ``work_dir``, unless it was inherited from an earlier attempt.
        """
        files.touch(self._spark, f"{self._folder}/finished")
        if not self._is_resumed:
            remove_owned_folder(self._spark, self.work_dir)


def invalidate_interrupted_run(spark: SparkSession, output: str) -> None:
    """Prevent an interrupted run from resuming. Call this before overwriting any of its outputs."""
    for last_run in files.list_names(spark, f"{output}/_progress")[-1:]:
        files.touch(spark, f"{output}/_progress/{last_run}/finished")


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
