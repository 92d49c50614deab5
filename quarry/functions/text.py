"""Tokenizers for word counts, as array-valued Columns.

Three dialects are supported:

* ``letter_runs``: maximal runs of ASCII letters; every other character
  (digit, accented letter, apostrophe, punctuation, space) separates words.
  Lower-case the exploded words afterwards, so that only ASCII letters are
  ever lower-cased.
* ``apostrophe_free_words``: lower-case the whole line with the Unicode
  mapping first (dotted capital I becomes ``i`` plus a combining dot), delete
  ASCII apostrophes so that ``don't`` becomes ``dont``, then take runs of
  ``a-z``.  Typographic apostrophes stay and separate words.
* ``raw_tokens``: split at every single space, as a plain string split does:
  trailing empty pieces are dropped, an empty line is one empty token and a
  line of spaces has none.  Case, punctuation, tabs and inner empty tokens are
  kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_runs(line: Column | str) -> Column:
    """Maximal runs of ASCII letters, case kept (lower-case after exploding)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit("[A-Za-z]+"), 0)


def apostrophe_free_words(line: Column | str) -> Column:
    """Runs of a-z after Unicode lower-casing and deleting ASCII apostrophes."""
    c = F.col(line) if isinstance(line, str) else line
    lower = F.collate(F.lower(F.collate(c, "UNICODE")), "UTF8_BINARY")  # whatever the JVM's locale
    return F.regexp_extract_all(F.replace(lower, F.lit("'"), F.lit("")), F.lit("[a-z]+"), 0)


def raw_tokens(line: Column | str) -> Column:
    """Pieces between single spaces, trailing empties dropped; ``""`` gives one empty token."""
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
