"""Recognise licences in texts by their sentences, with Spark SQL functions only.

A text is cut into normalised sentences.  Known licence sentences become small
numbers, and the numbers that a text holds, in order, are matched against rules:
a licence is recognised where all sentences of its rule follow each other,
whatever unknown sentences stand between them.  Where a longer rule matches, the
shorter ones that it contains don't count.  A line may end a sentence or not, so
texts are cut both ways.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
_ENDORSE = "to endorse or promote products derived from this software without specific prior written permission."
_NO_NAMES = [
    f"Neither the name of the copyright holder nor the names of its contributors may be used {_ENDORSE}",
    f"Neither the name of the copyright holder nor the names of contributors may be used {_ENDORSE}",
    f"The name of the author may not be used {_ENDORSE}",
]
_FILE_USE = "you may not use this file except in compliance with the License."


def gnu_rules(short: str, name: str, versions: list[str]) -> list[tuple[str, str]]:
    """Rules for the notices of a GNU licence; one that states no version gives ``short`` alone."""
    received = [f"You should have received a copy of the {name} along with this {work}." for work in ("program", "library")]
    rules = [(short, sentence) for sentence in received]
    for version in versions:
        number = version.removesuffix(".0")
        terms, published = "you can redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
        notices = [f"This work is licensed under the {name}, version {number}."]
        for stop in ",;":
            notices += [
                f"{terms} the {name} {published}{stop} either version {number} of the License, or (at your option) any later version.",
                f"{terms} the {name} {published}{stop} version {number} of the License.",
            ]
        notices += [f"{terms} the {name} {published}, version {number}."]
        notices += [f"{terms} the {name} version {number} {published}.", f"{terms} version {number} of the {name} {published}."]
        rules += [(f"{short}-{version}", f"{notice} {end}") for notice in notices for end in ("", *received)]
    return rules


#: Rules: a licence identifier and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); {_FILE_USE}'),
    ("Apache-2.0", f'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); {_FILE_USE}'),
    *gnu_rules("GPL", "GNU General Public License", ["2.0", "3.0"]),
    *gnu_rules("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    *gnu_rules("AGPL", "GNU Affero General Public License", ["3.0"]),
    *(
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
         f"If a copy of the MPL was not distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.")
        for scheme in ("http", "https")
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    *(
        ("ISC", f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.")
        for both in ("and", "and/or")
    ),
    ("BSD-2-Clause", _SOURCE + _BINARY),
    *(("BSD-3-Clause", _SOURCE + _BINARY + names) for names in _NO_NAMES),
    *(("BSD-4-Clause", _SOURCE + _BINARY + _ADVERTISING + names) for names in _NO_NAMES),
    ("all-rights-reserved", "All rights reserved."),
]

#: What ends a sentence.  The name of a holder differs from text to text, so the words around it do so too.
_END = r"[.!?;:]+(?=\s|$)|\n\s*\n|neither[^a-z0-9]+the[^a-z0-9]+name[^a-z0-9]+of\b[^;]{1,300}?\bnor[^a-z0-9]+the[^a-z0-9]+names[^a-z0-9]+of\b"


def sentences(text: Column, end: str) -> Column:
    """Sentences of a text, which ``end`` separates, as lower-case ASCII words with single spaces."""
    marked = F.regexp_replace(F.lower(text), end, "\u0001")
    plain = F.regexp_replace(F.regexp_replace(marked, r"[^a-z0-9\x01]+", " "), r" ?\x01[\x01 ]*", "\u0001")
    return F.split(F.trim(plain), "\u0001")


def normalised(text: str) -> list[str]:
    """The same for the text of a rule."""
    parts = re.split(_END, text.lower())
    return [words for part in parts if (words := re.sub(r"[^a-z0-9]+", " ", part).strip())]


def count_of(row: Column, mark: str) -> Column:
    """How often ``mark`` occurs in ``row``."""
    return (F.length(row) - F.length(F.replace(row, F.lit(mark), F.lit("")))) / len(mark)


def matched(rows: list[Column], mark: str, longer: list[str]) -> Column:
    """Whether ``mark`` occurs more often in one of the ``rows`` than as a part of ``longer`` marks."""
    if not longer:
        return F.concat(*rows).contains(mark)
    parts = []
    for row in rows:
        rest = row
        for other in longer:
            rest = F.replace(rest, F.lit(other), F.lit(";"))
        parts.append(count_of(row, mark) - count_of(rest, mark))
    return F.greatest(*(count_of(row, mark) for row in rows)) > F.greatest(*parts)


def find_licenses(docs: DataFrame, text: str = "text", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to every row of ``docs``.

    ``license_sentences`` holds the numbers of the known sentences of the text, in
    order; ``licenses`` the identifiers of all rules that match, sorted and distinct.
    Both are empty for NULL and empty texts.  Case, punctuation and line breaks
    inside a sentence don't matter.  Repeated rows get equal results; columns of
    ``docs`` with these names are replaced.
    """
    known = {s: n for n, s in enumerate(dict.fromkeys(s for _, body in rules for s in normalised(body)))}
    numbers = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    own = F.array(*map(F.lit, known))
    cuts = ("license_sentences", _END), ("_by_line", _END + r"|\n")
    for name, end in cuts:
        docs = docs.withColumn("_sentences", sentences(F.col(text), end))
        found = F.transform(F.filter("_sentences", lambda s: F.array_contains(own, s)), lambda s: F.element_at(numbers, s))
        docs = docs.withColumn(name, F.when(F.arrays_overlap("_sentences", own), found).otherwise(F.array().cast("array<int>")))
    rows = [F.concat(F.lit(";,"), F.array_join(name, ",,"), F.lit(",")) for name, _ in cuts]
    docs = docs.withColumn("_rows", F.array(*rows)).withColumn(
        "license_sentences", F.when(F.size("_by_line") > F.size("license_sentences"), F.col("_by_line")).otherwise(F.col("license_sentences"))
    )
    marks = {"".join(f",{known[s]}," for s in normalised(body)): name for name, body in rules}
    rows, matches = [F.col("_rows")[0], F.col("_rows")[1]], []
    for mark, name in marks.items():
        if not any(other in mark and other != mark and marks[other] == name for other in marks):
            longer = sorted((m for m in marks if mark in m and marks[m] != name), key=len, reverse=True)
            matches.append(F.when(matched(rows, mark, longer), F.lit(name)))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*matches))))
    found = F.when(F.size("license_sentences") > 0, found).otherwise(F.array().cast("array<string>"))
    return docs.withColumn("licenses", found).drop("_sentences", "_by_line", "_rows")
