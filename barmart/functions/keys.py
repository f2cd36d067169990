"""Hash keys, normalised string keys and null-safe change detection."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"


def surrogate_key(*columns: Column, null_token: str = NULL_TOKEN) -> Column:
    """Return the hex MD5 of the columns, cast to strings and joined by hyphens.

    Nulls are replaced with ``null_token`` so that they keep their position. Format timestamps
    with :func:`barmart.functions.dates.format_timestamp` first.
    """
    string_columns = [
        F.coalesce(column.cast("string"), F.lit(null_token)) for column in columns
    ]
    return F.md5(F.concat_ws("-", *string_columns))


def content_hash(*columns: Column | str) -> Column:
    """Return a null-safe 16-byte hash of ``columns``. The result is never null."""
    hash_input = F.struct(
        *(part for column in columns for part in (F.isnull(column), column))
    )
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), hash_input)), 16, "0") for seed in (0, 1)
    )
    return F.unhex(F.concat(*hex_hashes))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalised_key(text: Column) -> Column:
    """Return a matching key that ignores leading and trailing spaces and ASCII case."""
    return ascii_lower(F.trim(text))


def is_filled(text: Column | str) -> Column:
    """Return whether a string is neither null nor empty."""
    return F.coalesce(F.length(text) > 0, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def any_field_differs(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return whether two structs differ in any of ``fields``, using null-safe equality."""
    return any_of(~old[name].eqNullSafe(new[name]) for name in fields)
