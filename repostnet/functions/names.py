"""Column expressions for normalising account names and handling unknown ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    lower,
    replace,
    shiftright,
    split,
    trim,
    when,
)

UNKNOWN_ID = "0"


def name_key(name: Column | str) -> Column:
    """Build the account key by lowercasing and removing U+0020. Nothing else is normalised."""
    return replace(lower(name), lit(" "), lit(""))


def has_key(name: Column | str) -> Column:
    """Check for a non-empty key without computing it. Return null for a null name."""
    return trim(name) != ""


def nullify_unknown_id(column: str) -> Column:
    """Return the id in ``column``, or null if it is null, empty or ``UNKNOWN_ID``."""
    account_id = col(column)
    return when(~account_id.isin("", UNKNOWN_ID), account_id)


def coalesce_ids(*ids: Column | str) -> Column:
    """Return the first non-null id, falling back to the crawler's ``UNKNOWN_ID`` sentinel."""
    return coalesce(*ids, lit(UNKNOWN_ID))


def legacy_id(key: Column | str) -> Column:
    """Compute the legacy 32-bit vertex id: Java's ``String.hashCode`` of the key.

    Hash collisions are possible, so use it only to read and audit legacy outputs.
    """

    def hash_code_unit(acc: Column, code_unit: Column) -> Column:
        return (acc * 31 + code_unit).bitwiseAND(0xFFFFFFFF)

    def hash_character(acc: Column, character: Column) -> Column:
        code_point = F.ascii(character)
        high_surrogate = shiftright(code_point - 0x10000, 10) + 0xD800
        low_surrogate = code_point.bitwiseAND(0x3FF) + 0xDC00
        return when(code_point <= 0xFFFF, hash_code_unit(acc, code_point)).otherwise(
            hash_code_unit(hash_code_unit(acc, high_surrogate), low_surrogate)
        )

    def to_signed_int32(acc: Column) -> Column:
        return when(acc < 2**31, acc).otherwise(acc - 2**32)

    return aggregate(
        split(key, ""), lit(0).cast("bigint"), hash_character, to_signed_int32
    )
