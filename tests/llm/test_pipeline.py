"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def say(rng, count):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(name, text, None, "s", None if text is None else len(text)) for name, text in rows], SCHEMA)


def texts(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_quality_judges_texts_alone(spark):
    rng = random.Random(1)
    sample = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(50).collect()
    rows = [(r.doc_id, r.text) for r in sample] + [(None, None), (None, ""), (1, "  "), (2, say(rng, 30)), (2, say(rng, 30))]
    docs = documents(spark, rows)
    kept = STAGES["quality"](spark, docs.unionAll(docs), data_dir("sf0.001"))
    assert kept.columns == docs.columns
    found = texts(kept)
    assert found[::2] == found[1::2] and 25 <= len(found) // 2 <= len(rows)


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(2)
    base = say(rng, 200).split()
    near = [" ".join([*base[:at], "new", *base[at + 1 :]]) for at in (3, 90, 160)]
    alone = [(i, say(rng, 60)) for i in range(20, 25)]
    odd = [(30, None), (None, None), (31, ""), (32, " \n ")]
    rows = [(1, " ".join(base)), (2, near[0]), (None, near[1]), (3, near[2]), *alone, *odd]
    kept = texts(STAGES["near_duplicates"](spark, documents(spark, rows + rows[:2] * 3 + alone + [(20, "another text of its own")]), ""))
    assert sum(text in (" ".join(base), *near) for _, text in kept) == 1
    assert [row for row in kept if row[1] not in (" ".join(base), *near)] == sorted([*alone, *odd, (20, "another text of its own")], key=repr)


def test_removed_passages_leave_line_breaks(spark):
    rng = random.Random(3)
    shared, code = say(rng, 30), "def f(x):\n    return x\n\n"
    rows = [(1, shared), (2, f"{code}{shared}\n\n\tend — é"), (3, code), (4, shared), (5, None), (6, ""), (7, " \n"), (None, f"new {shared} y")]
    kept = texts(STAGES["repeated_passages"](spark, documents(spark, rows), ""))
    assert kept == sorted([(1, shared), (2, f"{code}\n\n\tend — é"), (3, code), (5, None), (6, ""), (7, " \n"), (None, "new  y")], key=repr)


def test_benchmark_documents_go(spark):
    item = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").where("text IS NOT NULL").first().text
    rows = [(1, f"before {item} after"), (2, "nothing of it"), (2, "nothing of it"), (3, None), (None, "")]
    kept = texts(STAGES["benchmarks"](spark, documents(spark, rows), data_dir("sf0.001")))
    assert kept == sorted(rows[1:], key=repr)


def test_packing_takes_every_row(spark):
    rows = [(1, "some words"), (1, "some words"), (2, None), (None, ""), (3, "word " * 3000)]
    packed = STAGES["packing"](spark, documents(spark, rows), "")
    assert packed.where("start = 0").count() == len(rows)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


@pytest.mark.parametrize("name", STAGES)
def test_empty_tables_stay_empty(spark, name):
    assert STAGES[name](spark, documents(spark, []), data_dir("sf0.001")).count() == 0
