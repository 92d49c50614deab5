"""Group documents whose word shingles nearly agree, with a grouped prefix join.

Shards of documents first count hashes of their shingles together, to order them
from rare to frequent.  Two sets that are similar enough must share one of the first
few, their prefixes.  Documents with identical prefixes and sizes form one group, and
only groups are matched on prefix shingles.

Sets are dealt into small blocks in which similar ones mostly lie side by side.  A group
visits only the blocks where it can have a partner: another group of like size that
shares a prefix shingle.  Its members are expanded there, and the pairs that pass
the filter are verified on the full sets.  Blocks report a spanning forest of links,
not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import places as P
from quarry.llm import words as W
from quarry.llm.components import components
from quarry.llm.order import numbered
from quarry.session import checkpoint_root

#: How many hashes of shingles are told apart when shards compare theirs, and the bits that are left out for that.
HASHES, HASH_CUT = 1 << 40, np.uint64(24)
SENT = "slot int, shard int, packed binary, counts binary"
#: Sets in a block, if each has fewer than ``BLOCK_SHINGLES`` shingles; blocks of larger sets hold fewer.
BLOCK, BLOCK_SHINGLES = 512, 2048
NOBODY = np.iinfo(np.int64).max

DESCRIBED = "doc_id long, n_shingles long, set_key long, group_key long, spare long, home long, tokens array<long>, members binary"


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, in order, and where those of each text begin."""
    found = W.split_words(texts, W.NOT_SPACE, lower=True)
    own, count = found.hashes(), np.diff(found.first)
    windows = W.hash_windows(own, length)
    text = np.repeat(np.arange(len(count)), count)
    whole = np.flatnonzero(np.arange(len(windows)) + length <= found.first[text[: len(windows)] + 1])
    hashes, text = [windows[whole]], [text[whole]]
    for size in range(1, length):  # a shorter text is one shingle
        short = np.flatnonzero(count == size)
        h = np.full(len(short), size, dtype=np.uint64)
        for k in range(size):
            h = W.mix(h, own[found.first[short] + k])
        hashes.append(h)
        text.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))[: len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def send_shingles(table: pa.Table, text: str, length: int, slots: int) -> pa.Table:
    """The distinct shingles of one shard, dealt to slots by their hashes, with how many documents have each.

    Hashes are packed as gaps between sorted numbers, which shuffle compression shrinks well.
    """
    own, count = np.unique(shingles(P.string_array(table, text), length)[0] >> HASH_CUT, return_counts=True)
    cuts = np.searchsorted(own, np.array([slot * HASHES // slots for slot in range(slots + 1)], dtype=np.uint64))
    filled = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[slot], cuts[slot + 1]) for slot in filled]
    return pa.table([
        pa.array(filled, pa.int32()), pa.array([table.column("_shard")[0].as_py()] * len(filled), pa.int32()),
        pa.array([P.planes(np.diff(own[part], prepend=0), "<u8") for part in spans], pa.binary()),
        pa.array([P.planes(count[part], "<u4") for part in spans], pa.binary()),
    ], names=["slot", "shard", "packed", "counts"])


def count_together(table: pa.Table) -> pa.Table:
    """Tell every shard how frequent each of its shingles in one slot is: 0 for one document, then with the logarithm."""
    packed, counts = (table.column(c).to_pylist() for c in ("packed", "counts"))
    sizes = [len(raw) // 8 for raw in packed]
    own = np.concatenate([np.cumsum(P.from_planes(raw, size, "<u8")) for raw, size in zip(packed, sizes, strict=True)])
    _, back = np.unique(own, return_inverse=True)
    total = np.bincount(back, np.concatenate([P.from_planes(raw, size, "<u4") for raw, size in zip(counts, sizes, strict=True)]))
    found = np.split(np.floor(4 * np.log2(total)).astype(np.uint8)[back], np.cumsum(sizes)[:-1])
    return pa.table([table.column("slot"), table.column("shard"), pa.array([f.tobytes() for f in found], pa.binary())], names=["slot", "shard", "packed"])


def describe(table: pa.Table, counted: pa.Table, text: str, doc_id: str, length: int, percent: int) -> pa.Table:
    """Each document's set, and the shingles of its prefix that other documents have too.

    ``spare`` is how many shingles come after those of the prefix that no other document has,
    and ``home`` the smallest of all, which similar sets mostly share.
    """
    own, first = shingles(P.string_array(table, text), length)
    _, back = np.unique(own >> HASH_CUT, return_inverse=True)
    slots = sorted(zip(counted.column("slot").to_pylist(), counted.column("packed").to_pylist(), strict=True))
    frequency = np.frombuffer(b"".join(raw for _, raw in slots), dtype=np.uint8)[back]  # 0 if no other document has it
    rows = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        tokens, size, often = own[low:high], high - low, frequency[low:high]
        prefix = np.lexsort((tokens, often))[: size + percent * size // -100 + 1] if size else np.zeros(0, np.int64)
        common = tokens[prefix[often[prefix] > 0]]
        chain = np.array([size], dtype=np.uint64)
        group = W.mix(chain, W.mix(np.sort(tokens[prefix]), np.uint64(1)).sum(dtype=np.uint64))
        whole = W.mix(chain, W.mix(tokens, np.uint64(2)).sum(dtype=np.uint64))
        rows.append((
            int(size), whole.view(np.int64)[0], group.view(np.int64)[0], int(size) - len(prefix) + len(common), tokens[:1].view(np.int64).sum(),
            common.view(np.int64), tokens.tobytes() if len(common) else None,
        ))
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    kinds = *[pa.int64()] * 5, pa.list_(pa.int64()), pa.binary()
    return pa.table([pa.array(P.ids(table, doc_id)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=DESCRIBED_NAMES)


DESCRIBED_NAMES = [column.split()[0] for column in DESCRIBED.split(", ")]


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, together: int = 4096) -> np.ndarray:
    """Sizes of the intersections of the sets ``left`` with the sets ``right``."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
    often = count > 1
    number = np.cumsum(often) - 1
    owner, token = owner[often[token]], number[token[often[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, int(often.sum()), together):
        part = slice(*np.searchsorted(token, [low, low + together]))
        flags = np.zeros((len(sets), together), dtype=np.float32)
        flags[owner[part], token[part] - low] = 1
        out += flags[left] @ flags[right].T
    return out


def candidates(prefixes: list[np.ndarray], size: np.ndarray, spare: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Flags of the pairs that may be similar: they share a prefix shingle, and enough others can follow it in both."""
    total = size[left][:, None] + size[right]
    room = np.minimum(spare[left][:, None], spare[right])
    return (common_counts(prefixes, left, right) > 0) & ((100 + percent) * room >= percent * total)


def verify(table: pa.Table, percent: int) -> pa.Table:
    """Links between the members of two blocks, as a spanning forest; pairs that others link already are skipped."""
    node, block, size, spare = (np.asarray(table.column(c)) for c in ("node", "block", "n_shingles", "spare"))
    sets = [np.frombuffer(m, dtype=np.uint64) for m in table.column("members").to_pylist()]
    prefixes = [np.array(t, dtype=np.int64) for t in table.column("tokens").to_pylist()]
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    maybe = candidates(prefixes, size, spare, left, right, percent)
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(number, np.cumsum(size)[:-1])
    root, own = np.arange(len(node)), np.zeros(len(names), dtype=bool)
    for a, row in zip(left, maybe, strict=True):
        other = right[row]
        other = other[root[other] != root[a]]
        if len(other):
            own[numbers[a]] = True
            both = np.add.reduceat(own[np.concatenate([numbers[b] for b in other])], np.cumsum(size[other]) - size[other], dtype=np.int64)
            own[numbers[a]] = False
            linked = np.append(root[other[100 * both >= percent * (size[a] + size[other] - both)]], root[a])
            root[np.isin(root, linked)] = linked.min()
    child = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": node[child], "b": node[root[child]]})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Find which documents are linked by near-equal texts, directly or through others.

    A document's set holds its distinct runs of ``length`` words, separated by
    ASCII white space, with A-Z in lower case; a shorter text is one run.  Two
    documents are linked if their sets' intersection is at least ``percent`` per
    cent of the union.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest identifier of the group.

    ``doc_id`` must be an integer column.  NULL, empty and blank texts have no
    shingles and are linked with nothing.  Repeated rows get equal results.  A row
    without an identifier gets the ``component_id`` of documents with the same set,
    or NULL, and links no others.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs, slots, _ = P.keyed(docs.select(doc_id, text), doc_id, text)
    by_shard = docs.drop("_key").groupBy("_shard")
    sent = by_shard.applyInArrow(lambda table: send_shingles(table, text, length, 2 * slots), SENT)
    counted = sent.groupBy("slot").applyInArrow(count_together, SENT.removesuffix(", counts binary"))
    described = (
        by_shard.cogroup(counted.withColumnRenamed("shard", "_shard").groupBy("_shard"))
        .applyInArrow(lambda own, found: describe(own, found, text, doc_id, length, percent), DESCRIBED)
        .checkpoint()
    )
    sets = (
        described.where(f"members IS NOT NULL AND doc_id < {NOBODY}")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "group_key", "spare", "home", "tokens")))
    ).checkpoint()
    links = verified_links(sets, described, percent).checkpoint()
    found = components(links).withColumnRenamed("component", "linked")
    classes = sets.select("set_key", "node").join(found, "node", "left").select("set_key", F.coalesce("linked", "node").alias("linked"))
    return described.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        F.nullif("doc_id", F.lit(NOBODY)).alias("doc_id"),
        "n_shingles",
        F.nullif(F.coalesce("linked", "doc_id"), F.lit(NOBODY)).alias("component_id"),
    )


def verified_links(sets: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar ``sets``; only sets that may have a partner are fetched from ``described``."""
    placed = numbered(sets.withColumn("all", F.lit(0)), "all", [F.col("home"), F.col("group_key"), F.col("node")], "at").drop("all", "home")
    large = F.least(F.floor(F.log2(F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(0.5)))) + 1, F.lit(BLOCK.bit_length() - 1))
    inner = F.floor(F.col("at") % BLOCK / F.pow(F.lit(2), BLOCK.bit_length() - 1 - large))
    placed = placed.withColumn("block", (F.floor(F.col("at") / BLOCK) * 16 + large) * BLOCK + inner).drop("at")
    groups = placed.groupBy("group_key", "block").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("n_shingles", "tokens")))
    postings = groups.select("group_key", "block", "n_shingles", "n", F.explode("tokens").alias("token"))
    held = postings.groupBy("token", F.col("block").alias("other")).agg(F.sum("n").alias("sets"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    like = (100 * F.col("n_shingles") >= percent * F.col("low")) & (100 * F.col("high") >= percent * F.col("n_shingles"))
    visits = postings.join(held, "token").where(like & ((F.col("block") != F.col("other")) | (F.col("sets") > 1))).select("group_key", "block", "other").distinct()
    members = described.where("members IS NOT NULL").select(F.col("doc_id").alias("node"), "set_key", "members")
    meeting = placed.join(visits, ["group_key", "block"]).join(members, ["node", "set_key"])
    return (
        meeting.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "n_shingles", "spare", "tokens", "members")
        .groupBy("low", "high")
        .applyInArrow(lambda table: verify(table, percent), "a long, b long")
    )
