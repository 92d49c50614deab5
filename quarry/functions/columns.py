"""Expressions over a whole list of prefixes, pairs or columns, and small value cleaners.

Each function takes the list and returns one finished Column, so a cleaning rule
stays a single expression in a single projection, however long the list is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the sane calendar range.  As text, a bare day sorts before its times.
DATE_LOWER = "1910-01-01"
DATE_UPPER = "2200-01-01 00:00:00"


def starts_with_any(column: str, prefixes: Sequence[str]) -> Column:
    """True when the value starts with any of the prefixes exactly; NULL for a NULL value."""
    if not prefixes:
        raise ValueError("at least one prefix is needed")
    found = F.col(column).startswith(prefixes[0])
    for prefix in prefixes[1:]:
        found = found | F.col(column).startswith(prefix)
    return found


def encode(column: str, pairs: Sequence[tuple[Any, Any]]) -> Column:
    """The second element of the first pair whose first element equals the value, else NULL."""
    if not pairs:
        raise ValueError("at least one pair is needed")
    cases = F
    for key, value in pairs:
        cases = cases.when(F.col(column) == F.lit(key), F.lit(value))
    return cases


def select_as(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """Columns for one ``select``: each source column under its new name, in order."""
    return [F.col(source).alias(name) for source, name in pairs]


def row_sum(columns: Sequence[str]) -> Column:
    """Row-wise sum in the columns' own type; any NULL term makes the sum NULL."""
    if not columns:
        raise ValueError("at least one column is needed")
    return F.expr(" + ".join("`" + name.replace("`", "``") + "`" for name in columns))


def positive_only(column: str) -> Column:
    """Values above 0 and NaN stay; 0, negatives and NULL become NULL."""
    return F.when(F.col(column) > 0, F.col(column))


def is_present(column: str) -> Column:
    """1 for any value, also an empty string or NaN, and 0 for NULL."""
    return F.col(column).isNotNull().cast("int")


def within_dates(column: str, lower: str = DATE_LOWER, upper: str = DATE_UPPER) -> Column:
    """Values in ``[lower, upper]``, both inclusive, else NULL; the type stays.

    Works on dates, timestamps (with or without zone) and ISO strings, which
    compare as text and are never parsed or reformatted.
    """
    return F.when(F.col(column).between(F.lit(lower), F.lit(upper)), F.col(column))
