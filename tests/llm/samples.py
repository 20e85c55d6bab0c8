"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repostnet.llm.corpus import SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Two words",
    "  spaces   and\ttabs \r\n\n\nand lines\n\n",
    "Ünïcödé İ ß ſ Ａ 风声 🍜 е́   　 x y \x00\x1f",
    "it's don't 'll 1,234.56 a.b,c... ▁mark <s> a\n\n<|endoftext|> b",
    "x" * 3000,
    "again " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "fingerprint",
    "component",
    "keep",
    "row",
    "cuts",
    "redacted",
    "count",
    "_route",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with the long-tailed word distribution of natural language."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    ranks = (int(5000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(rank * scale) % 50] for scale in (1, 0.02, 4e-4))
        for rank in ranks
    )


def make_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame from texts, with ids starting at 0 unless ``ids`` is given."""
    records = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in zip(
            range(len(texts)) if ids is None else ids, texts, strict=True
        )
    ]
    return make_df(spark, records, SCHEMAS["documents"]).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_pages_df(spark: SparkSession, pages) -> DataFrame:
    """Build a pages DataFrame from (url, html) pairs, with ids starting at 0."""
    records = [(page_id, *page) for page_id, page in enumerate(pages)]
    return make_df(spark, records, SCHEMAS["pages"]).coalesce(2)
