"""Code normalization, so that comparisons ignore case and trailing spaces.

The Column functions normalize table data; `normalize_code`, `normalize_unit` and `normalize_list` normalize parameters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"


def code(name: str) -> Column:
    """Right-trim and uppercase a code column."""
    return F.expr(f"upper(rtrim({name}))")


def normalize_unit_column(name: str) -> Column:
    """Right-trim and lowercase a unit column."""
    return F.expr(f"lower(rtrim({name}))")


def unit_key(unit: Column | str) -> Column:
    """Return the join key for a unit. Uses uppercase because the micro sign and Greek mu differ in lowercase."""
    return F.upper(unit)


def split_codes(column: Column | str) -> Column:
    """Split a pipe-delimited list into distinct, non-empty codes. Commas are not delimiters; null stays null."""
    items = F.transform(
        F.split(column, f"[{LIST_SEPARATOR}]"), lambda item: F.upper(F.trim(item))
    )
    return F.array_distinct(F.array_remove(items, ""))


def join_codes(codes: Column | str) -> Column:
    """Join an array of codes into a pipe-delimited string, sorted by code point."""
    return F.array_join(F.sort_array(codes), LIST_SEPARATOR)


def normalize_code(value: str | None) -> str | None:
    return None if value is None else value.rstrip(" ").upper()


def normalize_unit(value: str | None) -> str | None:
    return None if value is None else value.rstrip(" ").lower()


def normalize_list(items: Iterable[str] | str | None) -> tuple[str, ...] | None:
    """Return the sorted, distinct, non-empty codes of an iterable or pipe-delimited string. None stays None."""
    if items is None:
        return None
    if isinstance(items, str):
        items = items.split(LIST_SEPARATOR)
    return tuple(sorted({item.strip(" ").upper() for item in items} - {""}))
