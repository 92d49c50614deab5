"""The Merkle manifest against a plain computation of the same tree, proofs and changed rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import lower_ascii, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, at string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last hash, and for each node the runs on its way up with its place in each."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for way, i in zip(ways, at):
            way.append((runs[i // 8], i % 8))
        nodes, at = [h(*run) for run in runs], [i // 8 for i in at]
    return nodes[0], ways


def expected(rows):
    lower = lambda t: None if t is None else re.sub("[A-Z]+", lambda m: m[0].lower(), t)
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    tops = []
    for name in names:
        parts[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        tops.append(climb([leaf(row) for row in parts[name]]))
    root, above = climb([top for top, _ in tops])
    out = []
    for name, (subroot, ways), rest in zip(names, tops, above):
        for row, way in zip(parts[name], ways):
            own = leaf([*row[:4], lower(row[4])] if row[0] is not None and row[0] % 2 else row)
            proof = []
            for run, at in way + rest:
                proof += run[:at] + run[at + 1 :]
                own = h(*run[:at], own, *run[at + 1 :])
            out.append((row[0], leaf(row), subroot, root, "".join(proof), own, own == root))
    return sorted(out, key=repr)


def documents(counts):
    texts = [None, "", "Ébène ABC", "abc", "ABC", "A" * 300_000, "ß İ Z"]
    return [(i * 3 % 1000, f"s{i % 4}" if i % 5 else None, lang, i if i % 7 else None, texts[i % len(texts)]) for lang, n in counts.items() for i in range(n)]


@pytest.mark.parametrize("counts", [
    {"en": 530, None: 9, "": 1, "é": 8, "z": 65, "Z": 2}, {"en": 1}, {"en": 20}, {"a": 1, "b": 1}, {f"l{i}": 1 + i % 2 * 9 for i in range(75)},
])
def test_manifest_equals_plain_tree(spark, counts):
    rows = documents(counts)
    rows += [rows[0], (None, None, rows[0][2], None, None)] if len(rows) > 100 else []
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 2 == 1, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    found = manifest(docs, COLUMNS, {"text": text})
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
