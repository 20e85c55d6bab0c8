"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans. Regex, gazetteer and context labelers vote on each one.
Labeler accuracies are estimated over the whole corpus, and a classifier trained on the resulting
labels makes the final prediction.

Four *base* rules bypass voting: an email address; an IPv4 address with octets up to 255; 16 to 19
digits that pass the Luhn check; and a plus sign with 8 to 15 digits. The classifier also detects
obfuscated emails, IPv6, shorter card numbers, national phone and ID numbers, secrets and names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    format_string,
    greatest,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from repostnet.llm import pii_labelers
from repostnet.llm.corpus import (
    join_document_results,
    evaluate_once,
    text_hash,
    select_texts,
)
from repostnet.llm.pii_labelers import FEATURE_SIZES, SPAN_PATTERNS
from repostnet.llm.weak_supervision import WeakClassifier
from repostnet.scratch import materialize

MIN_PROBABILITY = 0.5
CONTEXT_CHARACTERS = 40
_DOCUMENT_KEYS = ("doc_id", "text_hash")


def _matches_with_context(number: int) -> Column:
    """Return the matches of pattern ``number`` with their context and preceding gap length."""
    matches = col(f"matches_{number}")

    def add_context(gaps: Column) -> Column:
        return transform(
            matches,
            lambda value, i: struct(
                lit(number).alias("proposer"),
                i.alias("place"),
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    match_structs = evaluate_once(
        split("text", SPAN_PATTERNS[number].pattern), add_context
    )
    return when(size(matches) > 0, match_structs).otherwise(array())


def _find_matches(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text_hash, proposer, value, before, after, start, end) for every match.

    ``regexp_extract_all`` returns no offsets, so they are running sums of gap and match lengths.
    """
    hint_names = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(p.hint for p in SPAN_PATTERNS))
    }
    hint_cols = {name: col("text").rlike(hint) for hint, name in hint_names.items()}
    match_cols = {
        f"matches_{i}": when(
            col(hint_names[spec.hint]), regexp_extract_all("text", lit(spec.pattern), 0)
        )
        for i, spec in enumerate(SPAN_PATTERNS)
    }
    extracted = (
        select_texts(documents)
        .select("*", text_hash())
        .withColumns(hint_cols)
        .withColumns(match_cols)
    )
    match_structs = concat(*map(_matches_with_context, range(len(SPAN_PATTERNS))))
    partition_keys = [*_DOCUMENT_KEYS, "proposer"]
    matches = (
        extracted.select(*_DOCUMENT_KEYS, inline(match_structs))
        .repartition(*partition_keys)
        .distinct()
    )
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy(partition_keys).orderBy("place")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - F.length("value")
    )


def propose_spans(documents: DataFrame) -> DataFrame:
    """Return candidate spans (doc_id, text_hash, kind, start, end, is_base) with votes and features.

    Base pattern matches count as PII if they pass their rule and are dropped otherwise.
    """
    kind = lit([spec.kind for spec in SPAN_PATTERNS])[col("proposer")]
    is_base = lit([spec.is_base for spec in SPAN_PATTERNS])[col("proposer")]
    classifier_inputs = {**pii_labelers.votes(), **pii_labelers.features()}
    return (
        _find_matches(documents)
        .withColumns({"kind": kind, "is_base": is_base})
        .withColumn("is_valid", pii_labelers.is_valid())
        .filter(~col("is_base") | pii_labelers.passes_base_rule())
        .withColumns(classifier_inputs)
        .select(*_DOCUMENT_KEYS, "kind", "start", "end", "is_base", *classifier_inputs)
    )


def train_span_classifier(candidates: DataFrame) -> WeakClassifier:
    """Estimate labeler accuracies and train the classifier separately for each PII kind."""
    return WeakClassifier.train(
        candidates, "kind", pii_labelers.LABELERS, FEATURE_SIZES
    )


def _max_previous_end() -> Column:
    """Return the maximum end offset of the document's preceding spans, or 0 if there are none."""
    sort_keys = ["start", desc("end"), desc("is_base"), "kind"]
    document_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(sort_keys)
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.max("end").over(preceding_window), lit(0))


def find_personal_data(
    documents: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return (doc_id, text_hash, kind, start, end, is_base, probability) for each PII span.

    Offsets are in code points, and ``end`` is exclusive. Base spans are always kept, even if they
    overlap; a classifier span contained in another span is dropped. Null and empty texts have no
    spans, and spans from duplicate rows are reported once.
    """
    candidates = materialize(propose_spans(documents))
    scored = candidates.withColumn(
        "probability", train_span_classifier(candidates).probability()
    )
    accepted = scored.filter(col("is_base") | (col("probability") >= min_probability))
    spans = accepted.withColumn("covered", _max_previous_end()).filter(
        "is_base OR end > covered"
    )
    return spans.select(
        *_DOCUMENT_KEYS, "kind", "start", "end", "is_base", "probability"
    )


def redact(documents: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as "<EMAIL>".

    Texts without spans, including nulls, are unchanged. All other columns are preserved, except
    that ``n_chars``, if present, is recomputed for redacted texts.
    """
    spans = find_personal_data(documents, min_probability).withColumn(
        "covered", _max_previous_end()
    )
    sorted_spans = sort_array(collect_list(struct("covered", "start", "kind"))).alias(
        "cuts"
    )
    by_document = spans.filter("end > covered").groupBy(*_DOCUMENT_KEYS)
    redactions = materialize(by_document.agg(sorted_spans, F.max("end").alias("rest")))

    def apply_redactions(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(F.slice(chars, start + 1, length), "")

        def redact_segment(span: Column) -> Column:
            placeholder = format_string("<%s>", upper(span["kind"]))
            return concat(slice_text(span["covered"], span["start"]), placeholder)

        redacted_prefix = array_join(transform(redactions["cuts"], redact_segment), "")
        return concat(redacted_prefix, slice_text(redactions["rest"], size(chars)))

    # Pack the input row into a struct to avoid name collisions with the columns added here.
    redacted = when(
        redactions["cuts"].isNotNull(),
        evaluate_once(split(documents["text"], ""), apply_redactions),
    )
    joined = join_document_results(documents, redactions, "left").select(
        struct(documents["*"]).alias("row"), redacted.alias("redacted")
    )
    columns = {name: col("row")[name] for name in documents.columns}
    columns["text"] = coalesce("redacted", columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = coalesce(F.length("redacted"), columns["n_chars"])
    return joined.select(*(value.alias(name) for name, value in columns.items()))
