"""Parsing of hand-typed price texts such as ``20.50$``, ``$20.50`` or ``-$4.50``.

A price is valid when, after removing surrounding white space, it is an
optional minus sign, an optional ``$``, digits, optionally a point and one or
two digits, then optionally spaces and a ``$`` - with at most one ``$`` in all.
Its amount is that signed number.  Everything else (empty, ``N/A``,
``20.50.0$``, NULL) is invalid and has no amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a valid price after trimming: sign, leading $, number, trailing $.
PRICE_PATTERN = r"^(-?)(\$?)([0-9]+(\.[0-9]{1,2})?)( *\$)?$"


def _col(price: Column | str) -> Column:
    return F.col(price) if isinstance(price, str) else price


def _trimmed(price: Column) -> Column:
    return F.regexp_replace(price, r"^\s+|\s+$", "")


def _grammar_ok(t: Column) -> Column:
    dollars = F.length(t) - F.length(F.replace(t, F.lit("$"), F.lit("")))
    return t.rlike(PRICE_PATTERN) & (dollars <= 1)


def price_amount(price: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The signed amount as ``decimal(precision, scale)``, NULL when invalid.

    A number too large for the decimal type also gives NULL (and is then
    reported invalid) instead of failing the job.
    """
    t = _trimmed(_col(price))
    signed = F.regexp_replace(t, PRICE_PATTERN, "$1$3")
    return F.when(_grammar_ok(t), signed.try_cast(f"decimal({precision},{scale})"))


def price_is_valid(price: Column | str) -> Column:
    """True when the text is a valid price, False otherwise (never NULL)."""
    return F.coalesce(price_amount(price).isNotNull(), F.lit(False))
