"""Turn crawled documents and pages into training data for language models.

document
    A row with an integer ``doc_id`` and a ``text``, and for some operators a ``lang``.
page
    A row with a ``page_id``, a ``url`` and its raw ``html``.

Every operator treats null text as empty and invalid UTF-8 as U+FFFD, processes texts in full,
returns an empty result for empty input, and reads only its documented columns. Filters pass all
other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
