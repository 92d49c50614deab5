"""Pack documents into fixed-length training sequences by first-fit decreasing.

Every document becomes token identifiers and an end mark, cut into pieces of at
most ``length`` tokens.  Pieces are dealt at random into groups of bounded size,
and each group is packed on its own: the largest piece first, into the first
sequence with enough room, which a tournament tree of free room finds in
logarithmic time.  Only sizes travel; the texts are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encode
from quarry.session import checkpoint_root

GROUP_PIECES = 8192

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


class FreeRoom:
    """A tournament tree over sequences; each node knows the most room below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [length] * (2 * self.leaves)
        self.length = length

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; return it and the offset there."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence, offset = node - self.leaves, self.length - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return sequence, offset


def first_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece; equal sizes keep their order."""
    tree = FreeRoom(len(sizes), length)
    sequence, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for piece in np.argsort(-sizes, kind="stable"):
        sequence[piece], offset[piece] = tree.place(int(sizes[piece]))
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, text: str, length: int, end_id: int) -> DataFrame:
    """One row per piece of each document, with ``docs``'s other columns, its size and a checksum."""
    kept = [c for c in docs.columns if c != text]
    fields = [f for f in docs.schema.fields if f.name in kept]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, body in enumerate(batch[text]):
                ids = encode(tokenizer, body, end_id)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
            out = batch[kept].take(rows).reset_index(drop=True)
            yield out.assign(start=starts, length=lengths, ids_crc32=sums, doc_tokens=totals)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*kept, text).mapInPandas(cut, f"{columns}, {PIECES}")


def pack(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024, end_id: int = 0,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign every token of every document to one place in one training sequence.

    ``tokenizer`` is a vocabulary file that every executor can read.  Returns one
    row per piece: ``doc_id``, ``start`` and ``length`` in the document's tokens,
    ``ids_crc32`` of its identifiers as little-endian unsigned 32-bit numbers,
    ``doc_tokens``, ``sequence_id``, and ``offset`` in that sequence.  Pieces of a
    sequence follow each other without gaps from 0.

    A NULL or empty text is a document of one end mark.  Repeated rows and rows
    with a NULL identifier are documents of their own.  An empty table gives no
    rows.  Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = token_pieces(docs, tokenizer, "text", length, end_id).checkpoint()
    groups = -(-pieces.count() // group_pieces) or 1

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.drop(columns="part").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(pack_group, f"doc_id {kind}, {PIECES}, sequence_id long, offset long")
    )
