"""Column expressions for parsing crawl fields and aggregating counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, greatest, lit, log1p, substring, when

# Crawlers pad fields with spaces, tabs and control characters: everything up to U+0020.
PADDING = "".join(map(chr, range(0x21)))


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing padding characters."""
    # Trimming a set of characters is slow and most fields are clean, so check both ends first.
    is_padded = (text < "!") | (substring(text.cast("binary"), -1, 1) < lit(b"!"))
    return when(is_padded, btrim(text, lit(PADDING))).otherwise(text)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum the column over rows matching ``where``, returning 0 if there are no values."""
    if where is not None:
        column = when(where, null_to_zero(column))
    return null_to_zero(F.sum(column))


def log_scale(column: Column | str) -> Column:
    """Apply ln(1 + x) to compress heavy-tailed counts, treating nulls and negatives as 0."""
    return log1p(greatest(column, lit(0)))
