"""Corpus operators against brute force and round trips, on small made-up texts with odd rows."""

import os
import pickle
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, embeddings, licenses, near_duplicates, packing, quality, repeats, tool_calls, training_order
from quarry.llm.components import components
from quarry.llm.language import identify, sample_each
from quarry.llm.tokens import encode

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: ``n_words`` and ``score`` clash with columns that operators add.
SCHEMA = "doc_id long, text string, lang string, n_words string, score string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "Né", "ti") for b in ("ra", "su", "mö", "", "xyzzyxyzzy")]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = say(45), [rng.choice(vocabulary) + str(i) for i in range(150)]
    out = [None, "", "  \n\t ", "one", "ONE", "one two", shared, f"{say(30)} {shared}\n{say(30)}", f"{shared} {shared}", "é" * 300 + " " + say(2500)]
    for edits in (0, 0, 1, 2, 6, 40):
        copy = list(base)
        for at in rng.sample(range(150), edits):
            copy[at] = f"new{rng.random()}"
        out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, None if i % 4 == 1 else "aa", "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, length, percent):
    sets = []
    for text in texts:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[j : j + length]) for j in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = near_duplicates.near_duplicates(docs, length=length, percent=percent).collect()
    assert {tuple(r) for r in got} == {(3 * i, len(s), 3 * root[i]) for i, s in enumerate(sets)}


def test_repeats_equal_brute_force_and_keep_repeated_rows(docs, texts):
    seen, expected = set(), []
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        expected.append((3 * i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = repeats.remove_repeats(docs.unionAll(docs)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(expected * 2)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_hits_equal_brute_force_in_any_number_of_blocks(spark, docs, texts, block_bytes):
    items = [("a", " ".join(texts[6].split()[5:25])), ("b", "ONE, two"), ("c", None), ("d", "?!"), ("e", " ".join(texts[10].split()[:12])), (None, "one")]
    found = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    for row, text in zip(found.orderBy("doc_id").collect(), texts, strict=True):
        words, hit, names = ALPHANUMERIC.findall(lower(text)), set(), set()
        for name, body in items:
            own = ALPHANUMERIC.findall(lower(body)) if name else []
            size = min(10, len(own))
            windows = {tuple(own[j : j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    names.add(name)
        assert (row.n_words, row.hit_items) == (len(words), sorted(names))
        assert {j for s in row.hit_spans for j in range(s.start, s.end)} == hit


def test_benchmark_blocks_stay_small_in_tasks():
    rng = random.Random(6)
    items = [(f"item{i}", " ".join(f"w{rng.randrange(20_000)}" for _ in range(300))) for i in range(1000)]
    windows = decontaminate.Windows(items, 10)
    windows.anchor(np.arange(len(windows.vocabulary())))
    assert len(pickle.dumps(windows)) < 10 * sum(len(text) for _, text in items)


def test_every_token_is_packed_once(spark, docs, texts):
    from tokenizers import Tokenizer

    marked = ["a page <|endoftext|> next page", "<|endoftext|><|endoftext|>\n x  <|endoftext|", "  <|endoftext|>  "]  # made up for the test
    docs = docs.unionByName(spark.createDataFrame([(3 * i, t, "aa", "x", "y") for i, t in enumerate(marked, len(texts))], SCHEMA))
    texts = [*texts, *marked]
    own = Tokenizer.from_file(tokenizer())
    rows = packing.pack(docs, tokenizer(), length=64, group_pieces=20).toPandas()
    for i, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = rows[rows.doc_id == 3 * i].sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert [zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64


def test_texts_with_long_white_space_get_the_same_identifiers():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer())
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "a" + " " * 99_999 + "b", " \t" * 50_000):
        assert encode(tokenizer(), text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_shards_hold_every_sequence_at_its_slot(docs, scratch):
    rows = training_order.write_shards(docs, f"{scratch}/shards", tokenizer(), length=64, shard_sequences=10, key=3).toPandas()
    assert sorted(rows.slot) == list(range(len(rows)))
    for row in rows.itertuples():
        (name,) = [n for n in os.listdir(f"{scratch}/shards/shard={row.shard}") if n.startswith("part")]
        with open(f"{scratch}/shards/shard={row.shard}/{name}", "rb") as shard:
            shard.seek(row.offset)
            assert zlib.crc32(shard.read(128)) == row.ids_crc32


def test_reading_shards_resumes_at_any_slot(spark, docs, scratch):
    sizes = {"length": 64, "shard_sequences": 10}
    rows = training_order.write_shards(docs, f"{scratch}/shards", tokenizer(), key=3, **sizes).toPandas().set_index("slot")
    crc = lambda found: {r.slot: zlib.crc32(np.array(r.ids, dtype="<u2").tobytes()) for r in found.collect()}
    read = lambda *slots: training_order.read_shards(spark, f"{scratch}/shards", *slots, **sizes)
    assert len(rows) > 25 and crc(read()) == rows.ids_crc32.to_dict()
    for stop in (0, 9, 10, 13, len(rows), len(rows) + 50):
        before, after = read(0, stop), read(stop)
        assert before.count() + after.count() == len(rows) and crc(before) | crc(after) == rows.ids_crc32.to_dict()
    assert sorted(r.slot for r in read(8, 21).collect()) == list(range(8, 21))
    with pytest.raises(Exception, match="doesn't consist of sequences"):
        training_order.read_shards(spark, f"{scratch}/shards", length=100, shard_sequences=10).collect()


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_feistel_is_a_permutation(count):
    assert sorted(training_order.feistel(np.arange(count), count, 9)) == list(range(count))


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 16))
    rows = [(i, (base[i % 6] + rng.standard_normal(16) * 0.08 * (i % 4)).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 16), (63, [float("nan")] * 16), (64, [None] * 16), (65, [1.0]), (66, [])]
    unit = np.array([v for _, v in rows[:61]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(linked.astype(float), 61) > 0
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    expected = [(i, int(linked[i].sum()) - 1, int(reach[i].argmax())) for i in range(61)] + [(i, 0, i) for i in range(61, 67)]
    assert [tuple(r) for r in got] == [(i, n, c, i == c) for i, n, c in expected]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_embeddings_of_several_lengths_in_many_cells(spark, kind):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for size, count in ((48, 900), (20, 300), (5, 40)):
        base = rng.standard_normal((count // 2, size))
        own = np.concatenate([base, base + rng.standard_normal(base.shape) * 0.2]).astype("f4")
        unit = own.astype(float) / np.linalg.norm(own.astype(float), axis=1, keepdims=True)
        expected |= {len(rows) + i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(axis=1))}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(own)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), cell_rows=40)
    assert sum(expected.values()) > 800
    assert {r.vec_id: r.n_links for r in found.collect()} == expected


@pytest.mark.parametrize("links_per_task", [9, 1000])
def test_components_of_a_chain_and_a_ring(spark, links_per_task):
    links = [(i, i + 1) for i in range(1, 40)] + [(i, 100 + (i + 1) % 9) for i in range(100, 109)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 109), 100), 200: 200}


def test_language_and_quality_are_learned(spark):
    rng = random.Random(1)
    kinds = {"aa": ["kalo", "tiro", "kasu"], "bb": ["wepf", "schu", "ungk"]}
    rows = [(i, " ".join(rng.choice(kinds[k]) for _ in range(20)) + "!#" * (40 * (i % 3 == 0)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "12 — 3", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify(docs.withColumn("kind", F.col("lang")), F.col("doc_id") < 60, steps=60).collect()}
    assert all(got[i].lang_pred == got[i].kind for i in range(60, 120))
    assert [(got[i].lang_pred, got[i].score) for i in (500, 501)] == [("und", 0.0)] * 2
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels, F.col("doc_id") < 60).where("doc_id < 500").collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 != 0) for r in scored)


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rng = random.Random(4)
    kinds = {"aa": ["kalo", "tiro", "kasu"], "bb": ["wepf", "schu", "ungk"], "cc": ["xyzzy", "qyxo", "yqzi"]}
    rows = [(" ".join(rng.choice(kinds[k]) for _ in range(20)), k) for k in ["aa", "bb"] * 20000 + ["cc"] * 2]
    docs = spark.createDataFrame(rows + rows[:1] * 2000, "text string, lang string")
    sample = sample_each(docs, 30).toPandas()
    assert sample.groupby("lang").text.agg(["size", "nunique"]).values.tolist() == [[30, 30], [30, 30], [2, 2]]
    found = identify(docs.withColumn("kind", F.col("lang")), F.lit(True), steps=60)
    assert found.where("kind = 'cc' AND lang_pred = 'cc'").count() == 2


def test_licenses_are_found_across_lines_and_case(spark):
    rule = " ".join(body for name, body in licenses.RULES if name == "BSD-2-Clause").replace("this list", "THIS\nlist")
    rows = [(1, f"Intro. {rule} More."), (2, rule.split(". ")[0] + "."), (3, "no stop\nAll rights reserved."), (4, None), (5, "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["BSD-2-Clause"], [], ["all-rights-reserved"], [], []]


def test_common_licence_notices_get_their_own_names(spark):
    gnu = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.  See the GNU {1}General Public License for more details.

You should have received a copy of the GNU {1}General Public License along with this program{0} if not, see the web."""
    two = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    three = two + """3. Neither the name of Made-up Works, Inc. nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
"""
    cases = [
        (gnu.format(";", "", ";", "2"), ["GPL-2.0"]), (gnu.format(":", "", ",", "3"), ["GPL-3.0"]),
        (gnu.format(";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]), (gnu.format(":", "Affero ", ",", "3"), ["AGPL-3.0"]),
        (gnu.split("\n\n")[2].format(".", ""), ["GPL"]), (two, ["BSD-2-Clause"]), (three, ["BSD-3-Clause"]), (three * 2, ["BSD-3-Clause"]),
        (three + two, ["BSD-2-Clause", "BSD-3-Clause"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
         "file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
         "copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string"))
    assert [r.licenses for r in found.orderBy("doc_id").collect()] == [names for _, names in cases]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: c waits for b, b for a; x and y wait for each other.
    calls = [(1, 1, i, n, a, d) for i, n, a, d in [
        ("c", "add", '{"y":1,"x":2}', ["b"]), ("b", "add", '{"x":"2"}', ["a"]), ("a", "add", "[", None), ("a", "add", "[", None),
        ("x", "sub", "{}", ["y"]), ("y", "add", '{"x":1,"in":{"y":2}}', ["x"]), (None, "add", "{}", None)]]
    results = [(1, "c", '{"b":1,"a":[2]}'), (1, "zz", "1"), (1, "b", "3")]
    whole = {"type": "integer"}
    tools = {"add": {"properties": {"x": whole, "y": whole}, "required": ["x", "y"]}}
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, depends_on array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), tools)
    got = {r.call_id: r for r in found.collect()}
    assert len(got) == found.count() == 6
    assert {k: r.level for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "zz": None}
    assert got["c"].message == '{"arguments":{"x":2,"y":1},"id":"c","name":"add","result":{"a":[2],"b":1}}'
    assert {k: sorted(r.errors) for k, r in got.items()} == {
        "c": [], "b": ["argument x", "argument y"], "a": ["bad arguments", "no result"], "x": ["cycle", "no result", "unknown tool"],
        "y": ["argument y", "cycle", "no result"], "zz": ["no call"]}


def test_arguments_are_checked_by_kind_of_type_at_any_depth(spark):
    point = {"type": "object", "properties": {"at": {"type": "number"}, "tags": {"type": "array", "items": {"type": "string"}}}, "required": ["at"]}
    schema = {"properties": {"p": point, "list": {"type": "array", "items": point}, "n": {"type": ["integer", "null"]}}, "required": ["p"]}
    cases = {  # made-up arguments
        '{"p":{"at":1.5}}': [], '{"p":{"at":12.5},"n":null}': [], '{"p":{"at":3,"tags":[],"more":1},"n":99999999999999999999}': [],
        '{"p":{"at":1e300,"tags":["a","b"]},"list":[]}': [], '{"p":{"at":"1"}}': ["p.at"], '{"p":{"tags":["a",2]}}': ["p.at", "p.tags[]"],
        '{"n":1.5}': ["n", "p"], '{"p":[1]}': ["p", "p.at"], '{"p":{"at":1},"list":[{"at":1},{"at":true}]}': ["list[]"],
    }
    rows = [(1, 1, str(i), "f", arguments) for i, arguments in enumerate(cases)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string").withColumn("depends_on", F.lit(None).cast("array<string>"))
    found = tool_calls.link_tool_calls(calls, calls.select("conv_id", "call_id", F.lit("1").alias("content")), {"f": schema})
    assert [sorted(r.errors) for r in found.orderBy("call_id").collect()] == [[f"argument {path}" for path in paths] for paths in cases.values()]
    assert tool_calls.link_tool_calls(calls.limit(0), calls.limit(0).select("conv_id", "call_id", F.lit("1").alias("content")), {}).count() == 0


def test_empty_tables_give_empty_results(spark, empty, scratch):
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id string, text string")
    for found in (
        near_duplicates.near_duplicates(empty), repeats.remove_repeats(empty), decontaminate.benchmark_hits(empty, items),
        packing.pack(empty, tokenizer()), identify(empty, F.lit(True)), quality.score_quality(empty, labels, F.lit(True)),
        licenses.find_licenses(empty), embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        training_order.write_shards(empty, f"{scratch}/none", tokenizer()),
    ):
        assert found.count() == 0
    assert training_order.read_shards(spark, f"{scratch}/none").count() == 0
