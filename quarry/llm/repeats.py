"""Remove passages that occur earlier in the corpus, found by fixed-block anchors.

Every document is cut into blocks of half a window, one after the other; these
are the reference.  Every run of that many words, at any position, probes them.
A repeated window always holds a whole block of its earlier occurrence, so
places without a hit can be skipped.  Hits are then extended: each full window
around a hit is compared with all equal windows, and those that are not the
first are removed, which together cover the maximal exact repeats.

Only hashes and positions meet in the comparison, and a task sends each distinct
window once, so a passage that a third of all documents share stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm import places as P
from quarry.llm import words as W

PROBE_BYTES, WINDOW_BYTES = 4, 7


def document_words(table, text: str, doc_id: str) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """Words of each text, and the key and identifier of each text."""
    column = P.string_array(table, text) if isinstance(table, pa.Table) else table.column(text)
    return W.split_words(column, W.NOT_SPACE), P.ids(table, "_key"), P.ids(table, doc_id)


def windows_at(found: W.Words, key: np.ndarray, doc_id: np.ndarray, length: int) -> P.Places:
    """Every window of ``length`` words that lies in one text."""
    hashes = W.hash_windows(found.hashes(), length)
    text = np.repeat(np.arange(len(key)), np.diff(found.first))[: len(hashes)]
    at = np.arange(len(hashes)) - found.first[text]
    whole = np.flatnonzero(np.arange(len(hashes)) + length <= found.first[text + 1])
    text = text[whole]
    return P.places(key[text], doc_id[text], at[whole], hashes[whole])


def probe(found: P.Places, block: int, slots: int, shards: int) -> list[pa.RecordBatch]:
    """Send one place for each distinct window to its slot; repeats within the task are hits already.

    The note of a place tells whether any of its equal windows is a reference block.
    """
    order = np.argsort(found.hash, kind="stable")
    run, first = P.runs_of(found.hash[order])
    reference = np.logical_or.reduceat(found.at[order] % block == 0, first) if len(first) else np.zeros(0, bool)
    sent = found.take(order[first])._replace(note=reference.astype(np.uint64))
    known = found.take(order[np.bincount(run)[run] > 1] if len(run) else order)
    return [P.pack(sent, P.slot_of(sent.hash, slots), PROBE_BYTES), findings(known, shards)]


def findings(found: P.Places, shards: int) -> pa.RecordBatch:
    """Pack places for the shards of their documents, as slots below 0."""
    return P.pack(P.places(found.key, found.doc_id, found.at, note=found.note), (-1 - found.key % shards).astype(np.int32), 0)


def hits(found: P.Places) -> np.ndarray:
    """Places whose words occur twice at least, once as a reference block."""
    order = np.argsort(found.hash, kind="stable")
    run, first = P.runs_of(found.hash[order])
    if not len(order):
        return order
    reference = np.maximum.reduceat(found.note[order], first) > 0
    return order[(reference & (np.bincount(run) > 1))[run]]


def earlier(found: P.Places) -> tuple[np.ndarray, np.ndarray]:
    """Places with the first occurrence of their window, and those with a later one."""
    order = np.lexsort((found.at, found.doc_id, found.hash))
    run, first = P.runs_of(found.hash[order])
    head = order[first][run] if len(order) else order
    later = (found.doc_id[order] != found.doc_id[head]) | (found.at[order] != found.at[head])
    return order[first], order[later]


def compare(sent: DataFrame, choose, shards: int) -> DataFrame:
    """Let the places in each slot meet; ``choose`` picks those to report to the shards of their documents."""

    def meet(table: pa.Table) -> pa.Table:
        if table.column("slot")[0].as_py() < 0:
            return table
        found = P.unpack(table)
        return pa.Table.from_batches([findings(found.take(choose(found)), shards)])

    return sent.groupBy("slot").applyInArrow(meet, P.PACKED).withColumn("_shard", -1 - F.col("slot"))


def word_indexes(found: P.Places, key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each place lies among the words of all texts; equal rows share the first one's words."""
    keys, row = np.unique(key, return_index=True)
    return first[row[np.searchsorted(keys, found.key)]] + found.at


def extend(found: W.Words, key: np.ndarray, doc_id: np.ndarray, hit: np.ndarray, block: int, window: int) -> P.Places:
    """The full windows that hold any of the blocks that begin at the words ``hit``."""
    own = found.hashes()
    text = W.text_of(hit, found.first)
    low = np.maximum(found.first[text], hit - (window - block))
    start = np.flatnonzero(W.covered(len(own), low, hit - low + 1))
    text = W.text_of(start, found.first)
    whole = start + window <= found.first[text + 1]
    start, text = start[whole], text[whole]
    hashes = np.zeros(len(start), dtype=np.uint64)
    for k in range(window):
        hashes = W.mix(hashes, own[start + k])
    return P.places(key[text], doc_id[text], start - found.first[text], hashes)


def kept_words(found: W.Words, text: int, keep: np.ndarray) -> bytes:
    """The words of a text that are flagged, joined by one space."""
    low, high = found.first[text], found.first[text + 1]
    starts, ends = found.starts[low:high][keep], found.ends[low:high][keep]
    if not len(starts):
        return b""
    begin, end = starts[0], ends[-1]
    own = np.append(found.data[begin:end], np.uint8(0x20))
    own[ends - begin] = 0x20
    return own[W.covered(len(own), starts - begin, ends - starts + 1)][:-1].tobytes()


def cut_text(found: W.Words, text: int, keep: np.ndarray, at: np.ndarray) -> bytes:
    """A text without its unflagged words and the white space between two of these; ``at`` holds where texts begin."""
    low, high = found.first[text], found.first[text + 1]
    edges = np.flatnonzero(np.diff(~keep, prepend=False, append=False)).reshape(-1, 2)
    starts, ends = found.starts[low:high][edges[:, 0]], found.ends[low:high][edges[:, 1] - 1]
    own = found.data[at[text] : at[text + 1]]
    return own[~W.covered(len(own), starts - at[text], ends - starts)].tobytes()


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, layout: bool = False
) -> DataFrame:
    """Add what is left of every text once passages that occur earlier are removed.

    Words are separated by ASCII white space and compared as they are.  A word is
    removed if any ``window`` consecutive words that hold it also start earlier: in
    a document with a smaller ``doc_id`` (an integer), or earlier in the same one.
    New columns, which replace columns of ``docs`` with these names:

    * ``n_words`` and ``n_removed``: words of the text, and removed ones.
    * ``kept_text``: the words that stay, joined by one space; empty for NULL.  With
      ``layout``, the text as it was, line breaks and indentation included, from
      the first to the last word of each removed passage cut out.

    Every row stays.  Rows that are equal in identifier and text count as one
    document.  A NULL identifier counts as larger than all others.  Texts shorter
    than a window lose nothing.  ``window`` must be even.
    """
    block = window // 2
    docs = docs.drop("n_words", "n_removed", "kept_text")
    names = docs.columns
    docs, slots, shards = P.keyed(docs, doc_id, text)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(0), 2 * W.SLICE_BYTES):
                found, key, order = document_words(batch.slice(low, high - low), text, doc_id)
                yield from probe(windows_at(found, key, order, block), block, slots, shards)

    def windows(table: pa.Table, hit: pa.Table) -> pa.Table:
        if not table.num_rows or not hit.num_rows:
            return P.PACKED_ARROW.empty_table()
        found, key, order = document_words(table, text, doc_id)
        full = extend(found, key, order, np.unique(word_indexes(P.unpack(hit), key, found.first)), block, window)
        once, later = earlier(full)
        once = full.take(once)
        return pa.Table.from_batches([P.pack(once, P.slot_of(once.hash, slots), WINDOW_BYTES), findings(full.take(later), shards)])

    def strip(table: pa.Table, repeated: pa.Table) -> pa.Table:
        found, key, _ = document_words(table, text, doc_id)
        removed = W.covered(len(found.starts), word_indexes(P.unpack(repeated), key, found.first), window)
        _, row, back = np.unique(key, return_index=True, return_inverse=True)
        at = W.text_bytes(P.string_array(table, text))[1]
        keep = [~removed[found.first[r] : found.first[r + 1]] for r in row[back]]
        return pa.table([
            *(table.column(name) for name in names),
            pa.array(np.diff(found.first)),
            pa.array([int((~k).sum()) for k in keep], pa.int64()),
            pa.array([cut_text(found, t, k, at) if layout else kept_words(found, t, k) for t, k in enumerate(keep)], pa.binary()).cast(pa.string()),
        ], names=[*names, "n_words", "n_removed", "kept_text"])

    by_shard = docs.groupBy("_shard")
    probes = docs.select(text, doc_id, "_key").mapInArrow(anchors, P.PACKED)
    full = by_shard.cogroup(compare(probes, hits, shards).groupBy("_shard")).applyInArrow(lambda d, h: windows(d, h), P.PACKED)
    later = compare(full, lambda found: earlier(found)[1], shards)
    result = StructType([*docs.select(*names).schema, *(StructField(n, LongType()) for n in ("n_words", "n_removed")), StructField("kept_text", StringType())])
    return by_shard.cogroup(later.groupBy("_shard")).applyInArrow(lambda d, r: strip(d, r), result)
