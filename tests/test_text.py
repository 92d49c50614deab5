import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import apostrophe_free_words, letter_runs, raw_tokens
from quarry.operators import search
from quarry.operators import wordcount as wc
from quarry.plans import text_queries as tq

from .conftest import data_dir, rows_of, sql_rows

# Made-up lines with the awkward cases: apostrophes, accents, digits inside
# words, a dotted capital I, tabs, empty and all-space lines.
LINES = [
    "Don't stop", "cafés log4j", "İzmir", "a A  b,", "", "   ", " a ", "it’s fine\tnow",
    "UPPER lower MiXeD", "x'y'z", "Don't stop",
]


def java_split(line):
    """Plain-Python split at single spaces that drops trailing empty pieces."""
    parts = line.split(" ")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_df(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_letter_runs_examples(spark):
    df = spark.createDataFrame([("Don't stop",), ("cafés log4j",), ("İzmir",)], "line string")
    got = [r.w for r in df.select(letter_runs("line").alias("w")).collect()]
    assert got == [["Don", "t", "stop"], ["caf", "s", "log", "j"], ["zmir"]]


def test_apostrophe_words_examples(spark):
    df = spark.createDataFrame([("Don't stop",), ("İzmir",), ("it’s",)], "line string")
    got = [r.w for r in df.select(apostrophe_free_words("line").alias("w")).collect()]
    assert got == [["dont", "stop"], ["i", "zmir"], ["it", "s"]]


def test_raw_tokens_examples(spark):
    df = spark.createDataFrame([(x,) for x in ["a A  b,", "", "   ", " a "]], "line string")
    got = [r.t for r in df.select(raw_tokens("line").alias("t")).collect()]
    assert got == [["a", "A", "", "b,"], [""], [], ["", "a"]]


def test_word_counts_match_brute_force(spark):
    df = lines_df(spark)
    letters = Counter(w.lower() for line in LINES for w in re.findall("[A-Za-z]+", line))
    apost = Counter(w for line in LINES for w in re.findall("[a-z]+", line.lower().replace("'", "")))
    raw = Counter(t for line in LINES for t in java_split(line))
    assert dict(wc.word_counts(df, wc.LETTERS).collect()) == letters
    assert dict(wc.word_counts(df, wc.APOSTROPHE).collect()) == apost
    assert dict(wc.raw_token_counts(df).collect()) == raw


def test_word_counts_case_does_not_matter(spark):
    a = spark.createDataFrame([("Hello World",)], "line string")
    b = spark.createDataFrame([("hello WORLD",)], "line string")
    assert sorted(wc.word_counts(a).collect()) == sorted(wc.word_counts(b).collect())


def test_by_path_sums_to_total(spark):
    df = spark.createDataFrame([("f1", "a b a"), ("f2", "a c"), ("f2", "123")], "path string, line string")
    per = wc.word_counts_by_path(df).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert sorted(per.collect()) == sorted(wc.word_counts(df).collect())


def test_top_words_ties_by_word(spark):
    df = spark.createDataFrame([("b a c b a c d",)], "line string")
    got = [tuple(r) for r in wc.top_words(df, 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_distinct_words_estimate(spark):
    df = spark.createDataFrame([(" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(600)),)], "line string")
    r = wc.distinct_words_approx(df).first()
    exact = wc.word_counts(df).count()
    assert r.n_words == 600 and abs(r.distinct_words - exact) <= 0.02 * exact


def test_apostrophe_words_do_not_depend_on_the_locale():
    import os
    import subprocess
    import sys

    code = """
from pyspark.sql import SparkSession
from quarry.functions.text import apostrophe_free_words
s = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
     .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR").getOrCreate())
print("WORDS", *s.createDataFrame([("INDIGO caf\u00e9",)], "v string").select(apostrophe_free_words("v")).first()[0])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    ran = subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
    assert "WORDS indigo caf" in ran.stdout, ran.stderr[-2000:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_keywords_match_reference_sql(spark, scale):
    assert rows_of(tq.file_keywords(spark, data_dir(scale))) == sql_rows(data_dir(scale), tq.FILE_KEYWORDS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_job_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert rows_of(tq.text_search_job(spark, folder)) == sql_rows(folder, tq.TEXT_SEARCH_JOB_SQL)


def test_searches_from_a_stored_index(spark, scratch):
    lines = [("b", "Tea and milk"), ("a", "milk, tea"), ("a", "and"), ("c", "Tea tea TEA"), ("d", "123"), ("e", "coffee")]
    search.build_index(spark.createDataFrame(lines, "path string, line string"), f"{scratch}/index", folders=3)
    ask = lambda *searches, k=10: [tuple(r) for r in search.search(spark, f"{scratch}/index", list(searches), k).orderBy("search", "rank").collect()]
    assert [r[1:3] for r in ask("tea")] == [(1, "c"), (2, "a"), (3, "b")]  # a and b tie
    assert [r[1:] for r in ask("MILK tea")] == [r[1:] for r in ask("tea Milk milk")]
    assert len(ask("coffee", "coffee")) == 1 and ask("coffee", "tea", k=1)[1][2] == "c"
    assert ask("unheard", "123", "") == [] and ask() == []
    search.build_index(spark.createDataFrame([], "path string, line string"), f"{scratch}/empty")
    assert search.search(spark, f"{scratch}/empty", ["tea"]).count() == 0
