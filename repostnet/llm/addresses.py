"""Column expressions for parsing URLs. None of them raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
)

from repostnet.llm.corpus import sanitize_column

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)(?::[0-9]*)?([^?#]*)"
)
_NUMERIC_HOST = r"^[0-9.]+$|^\["
# Second-level labels used by country-code registries, as in "co.uk".
_REGISTRY_LABELS = "ac|co|com|edu|go|gob|gov|ne|net|or|org"


def host_of(url_col: str) -> Column:
    """Extract the lowercase host without user info, port or trailing dot; empty if absent."""
    host = lower(regexp_extract(sanitize_column(url_col), _URL_PATTERN, 1))
    return rtrim(host, lit("."))


def host_labels(host: Column) -> Column:
    """Split a host into DNS labels. An IP address has no parent domains, so it is not split."""
    return when(host.rlike(_NUMERIC_HOST), array(host)).otherwise(split(host, r"\."))


def suffix_of(host: Column) -> Column:
    """Return the top-level domain, or an empty string for an IP address."""
    return when(host.rlike(_NUMERIC_HOST), "").otherwise(substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """Return the registered domain, such as "example.com" or "example.co.uk"."""
    return (
        when(host.rlike(_NUMERIC_HOST), host)
        .when(
            host.rlike(rf"\.({_REGISTRY_LABELS})\.[a-z][a-z]$"),
            substring_index(host, ".", -3),
        )
        .otherwise(substring_index(host, ".", -2))
    )


def path_segments(url_col: str) -> Column:
    """Return percent-decoded path segments, resolving "." and ".." and dropping empty ones."""
    path = rtrim(regexp_extract(sanitize_column(url_col), _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = F.filter(
        split(decoded, r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(decoded.contains(".."), resolved).otherwise(segments)
