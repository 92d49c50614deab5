"""Importance resampling against a plain computation of every document's score."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.importance import kth_key, resample

SCHEMA = "doc_id long, text string, n_words string, score string"


def buckets(text, count=10_000):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % count for run in runs]


def expected(rows, target, percent):
    own, wanted = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([t for _, t in rows], target))
    total, aim = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((own[b] + 1) * (aim + 10_000))))
    out = []
    for name, text in rows:
        words, runs = buckets(text)
        h = int(hashlib.sha256(f"42:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        out.append([name, words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("percent", [5, 60])
def test_resampling_equals_plain_computation(spark, percent):
    rng = random.Random(3)
    vocabulary = ["Ka", "lo", "né", "x1", "of", "a" * 70, "日本語" * 40, "ti'ra", "b" * 63]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", " !? ", "one", say(19), say(20), say(3000), "word" * 60_000] + [say(rng.randrange(10, 60)) for _ in range(150)]
    rows = [(i * 7, text) for i, text in enumerate(texts)] + [(None, say(30)), (35, texts[5]), (35, texts[5])]
    target = [say(40), None, "", "Ka lo ka LO"]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, target, percent)


def test_kth_key_is_exact_with_many_equal_rows(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(-40, 40), rng.randrange(5)) for _ in range(3000)] + [(7, 7)] * 1500
    rows = spark.createDataFrame(keys, "a long, b long")
    for k in (1, 1234, 3000, 4500):
        assert kth_key(rows, k) == sorted(keys)[k - 1]
    assert kth_key(rows, 0) is kth_key(rows, 4501) is None


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b", "x", "y")], SCHEMA)
    assert resample(some.where(F.lit(False)), some).count() == 0
    assert [tuple(r)[:3] for r in resample(some, some.where(F.lit(False))).collect()] == [(1, 2, 3)]
