"""Find benchmark passages in documents with a prefix-filtered set join.

Every ``window`` consecutive words of a benchmark item are a set that a document
must contain whole.  For full containment one necessary token is enough, so
each window is looked up by its rarest word alone, rarity being counted over
all documents.  A hit gives the place where the window would have to start; it
is kept if the window fits into the document there, and every word is then
compared.

The benchmark is the stated query set: it is taken in blocks of bounded size,
and each block passes over all documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.session import checkpoint_root

BLOCK_BYTES = 16 << 20


class Windows:
    """Distinct word windows of one block of items, ready to be looked up.

    Every word of the items is held once; windows are places among these words.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in items]
        found = W.split_words(pa.array([text for _, text in items], pa.large_string()), W.LETTERS_DIGITS, lower=True)
        self.words, counts = found.hashes(), np.diff(found.first)
        length = np.minimum(counts, window)
        per_item = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(items)), per_item)
        start = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + found.first[:-1][item]
        size = length[item]
        whole = size.astype(np.uint64)
        for k in range(window):
            inside = np.flatnonzero(k < size)
            whole[inside] = W.mix(whole[inside], self.words[start[inside] + k])
        _, once, back = np.unique(whole, return_index=True, return_inverse=True)
        pairs = np.unique(back * len(items) + item)
        self.start, self.size = start[once].astype(np.int32), size[once].astype(np.int16)
        self.items = (pairs % max(1, len(items))).astype(np.int32)  # of window w: items[item_at[w]:item_at[w + 1]]
        self.item_at = np.searchsorted(pairs, np.arange(len(once) + 1) * len(items)).astype(np.int32)

    def vocabulary(self) -> np.ndarray:
        """The distinct words of all items, in order."""
        return np.unique(self.words)

    def anchor(self, frequency: np.ndarray) -> None:
        """Choose each window's rarest word, given how often every vocabulary word occurs."""
        rank = frequency[np.searchsorted(self.vocabulary(), self.words)]
        self.offset, least = np.zeros(len(self.start), dtype=np.int16), rank[self.start]
        for k in range(1, int(self.size.max(initial=0))):
            inside = np.flatnonzero(k < self.size)
            rarer = inside[rank[self.start[inside] + k] < least[inside]]
            self.offset[rarer], least[rarer] = k, rank[self.start[rarer] + k]
        anchors = self.words[self.start + self.offset]
        self.order = np.argsort(anchors, kind="stable").astype(np.int32)
        self.anchors, at = np.unique(anchors[self.order], return_index=True)
        self.anchor_at = np.append(at, len(anchors)).astype(np.int32)

    def occurrences(self, own: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start word, window) of every window that occurs in the texts with word hashes ``own``."""
        which, place = lookup(self.anchors, own)
        starts, windows = [], []
        many = self.anchor_at[which + 1] - self.anchor_at[which]
        bounds = np.searchsorted(np.cumsum(many), np.arange(0, many.sum() + 1, 1 << 20))
        for low, high in zip(bounds, [*bounds[1:], len(which)], strict=True):
            n = many[low:high]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.order[np.repeat(self.anchor_at[which[low:high]], n) + step]
            at = np.repeat(place[low:high], n)
            start = at - self.offset[window]
            text = W.text_of(at, first)
            fits = (start >= first[text]) & (start + self.size[window] <= first[text + 1])
            start, window = start[fits], window[fits]
            for k in range(int(self.size.max())):
                same = k >= self.size[window]
                same |= own[np.minimum(start + k, len(own) - 1)] == self.words[np.minimum(self.start[window] + k, len(self.words) - 1)]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def lookup(table: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in sorted ``table``, place in ``own``) of the hashes that the table has."""
    low = np.uint64(0xFFFF)
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[table & low] = True
    place = np.flatnonzero(maybe[own & low])
    which = np.minimum(np.searchsorted(table, own[place]), len(table) - 1)
    hit = table[which] == own[place]
    return which[hit], place[hit]


def word_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted ``vocabulary`` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            column = batch.column(0)
            for low, high in W.slices(column):
                own = W.split_words(column.slice(low, high - low), W.LETTERS_DIGITS, lower=True).hashes()
                total += np.bincount(lookup(vocabulary, own)[0], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    sums = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(vocabulary), dtype=np.int64)
    for row in sums.toLocalIterator():
        out[row["word"]] = row["n"]
    return out


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to every document which benchmark items it holds, and where.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  An item of fewer words than ``window`` is one window.  Columns
    of the result, after those of ``docs`` (which keep their values; a column
    of ``docs`` with one of these names is replaced):

    * ``n_words``: words of the text; 0 for NULL or empty texts.
    * ``hit_spans``: array of ``[first word, end)`` spans, disjoint and in order.
    * ``hit_items``: identifiers, as strings, of the items with occurring
      windows, sorted and distinct.

    Rows are neither dropped nor merged: repeated rows, also with a NULL
    identifier, each get their own result.  Items with NULL or wordless text, or
    without an identifier, match nothing.  ``block_bytes`` bounds the part of the
    benchmark that a task holds at a time, at up to ten times its size in memory; each
    further block costs one more pass over the documents.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body")).where(
        "item IS NOT NULL AND body IS NOT NULL"
    )
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.array().cast("array<struct<start:long,end:long>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = Windows([tuple(r) for r in part.toLocalIterator()], window)
        if block:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        if len(windows.size):
            windows.anchor(word_frequencies(docs, text, windows.vocabulary()))
        docs = docs.mapInArrow(marker(windows, docs.columns.index(text)), docs.schema)
    return docs


def marker(windows: Windows, text: int):
    """The task function that adds one block's hits to the last three columns."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(text)):
                yield mark_slice(batch.slice(low, high - low), text, windows)

    return mark


def mark_slice(batch: pa.RecordBatch, text: int, windows: Windows) -> pa.RecordBatch:
    found = W.split_words(batch.column(text), W.LETTERS_DIGITS, lower=True)
    own, n = found.hashes(), batch.num_rows
    *rest, _, old_spans, old_items = batch.columns
    spans, names = old_spans.to_pylist(), old_items.to_pylist()
    if len(own) and len(windows.size):
        start, window = windows.occurrences(own, found.first)
        texts = W.text_of(start, found.first)
        by_text = np.argsort(texts, kind="stable")
        start, window, texts = start[by_text], window[by_text], texts[by_text]
        for low, high in zip(*runs(texts), strict=True):
            t = texts[low]
            base, count = found.first[t], found.first[t + 1] - found.first[t]
            begins = np.append(start[low:high] - base, [s["start"] for s in spans[t]]).astype(np.int64)
            sizes = np.append(windows.size[window[low:high]], [s["end"] - s["start"] for s in spans[t]]).astype(np.int64)
            edges = np.flatnonzero(np.diff(W.covered(count, begins, sizes).astype(np.int8), prepend=0, append=0))
            spans[t] = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
            hit = {windows.names[i] for w in np.unique(window[low:high]) for i in windows.items[windows.item_at[w] : windows.item_at[w + 1]]}
            names[t] = sorted(hit.union(names[t]))
    return pa.RecordBatch.from_arrays(
        [*rest, pa.array(np.diff(found.first)), pa.array(spans, old_spans.type), pa.array(names, old_items.type)],
        schema=pa.schema([*batch.schema][:-3] + [pa.field("n_words", pa.int64()), *[*batch.schema][-2:]]),
    ) if n else batch


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    cut = np.flatnonzero(np.diff(values)) + 1
    return (np.append(0, cut), np.append(cut, len(values))) if len(values) else (cut, cut)
