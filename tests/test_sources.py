import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import sinks
from quarry.sources.text import number_rows, read_text_folder


def test_text_folder_scan_keeps_paths_and_text(spark, scratch):
    os.makedirs(os.path.join(scratch, "d", "sub dir"))
    # Made-up file contents with tabs, blank lines and non-ASCII text.
    with open(os.path.join(scratch, "d", "sub dir", "a+b %c.txt"), "w", encoding="utf-8") as f:
        f.write("x\t y\n\n   \ncafé’s\n")
    with open(os.path.join(scratch, "d", "top.log"), "w", encoding="utf-8") as f:
        f.write("one\n")
    got = sorted(tuple(r) for r in read_text_folder(spark, os.path.join(scratch, "d")).collect())
    assert got == sorted(
        [("sub dir/a+b %c.txt", "x\t y"), ("sub dir/a+b %c.txt", ""), ("sub dir/a+b %c.txt", "   "),
         ("sub dir/a+b %c.txt", "café’s"), ("top.log", "one")]
    )


def test_number_rows_follows_file_order(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("line"))
    rows = number_rows(df).collect()
    assert sorted((r.line_no, int(r.line)) for r in rows) == [(i + 1, i) for i in range(1000)]


def test_pairs_sinks(spark, scratch):
    counts = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "word string, cnt long")
    semi = os.path.join(scratch, "semi")
    sinks.write_pairs(counts.repartition(3), semi)
    assert sorted(r.value for r in spark.read.text(semi).collect()) == ["a;2", "b;1", "c;3"]
    with pytest.raises(Exception):
        sinks.write_pairs(counts, semi)
    tab = os.path.join(scratch, "tab")
    sinks.write_sorted_pairs_file(counts.repartition(3), tab)
    data = [f for f in os.listdir(tab) if f.startswith("part-")]
    assert len(data) == 1
    with open(os.path.join(tab, data[0])) as f:
        assert f.read() == "a\t2\nb\t1\nc\t3\n"
    before = sorted(os.listdir(tab))
    with pytest.raises(Exception):
        sinks.write_sorted_pairs_file(counts, tab)
    assert sorted(os.listdir(tab)) == before


def test_register_tables_and_sql(spark):
    from quarry.sources.tables import register_tables

    from .conftest import data_dir

    register_tables(spark, data_dir("sf0.001"), ["movies"])
    n = spark.sql("SELECT count(*) AS n FROM movies WHERE movie_id > :lo", args={"lo": 0}).first().n
    assert n == spark.read.parquet(f"{data_dir('sf0.001')}/movies.parquet").where("movie_id > 0").count()


def test_per_row_and_per_partition_sinks(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.range(1, 6, numPartitions=2)
    sinks.for_each_row(df, lambda r: acc.add(r.id))
    assert acc.value == 15
    parts = spark.sparkContext.accumulator(0)
    sinks.for_each_partition(df, lambda rows: parts.add(1))
    assert parts.value == 2


def test_paths_are_relative_for_any_spelling_of_the_folder(spark, scratch):
    os.makedirs(f"{scratch}/d/sub")
    with open(f"{scratch}/d/sub/a.txt", "w") as file:
        file.write("x\n")
    for folder in (f"{scratch}/d", f"{scratch}//d/", f"file:{scratch}//d", f"file://{scratch}/d//"):
        assert [tuple(r) for r in read_text_folder(spark, folder).select("path", "line").collect()] == [("sub/a.txt", "x")]
