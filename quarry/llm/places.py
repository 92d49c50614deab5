"""Hashed places in documents, packed so that billions of them can be shuffled.

A place is a position in a document with a hash of what stands there.  Tasks
send places to the slot that their hash falls into, many places to a row: per
document its key and identifier once, then position gaps and hashes as byte
planes, which shuffle compression shrinks well.  A slot compares equal hashes and
sends its findings, packed alike but without hashes, to the shard of the
document, where they meet the text.  The numbers of slots and shards follow the
size of the corpus, so each stays small.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BYTES, SHARD_BYTES = 24 << 20, 4 << 20

PACKED = "slot int, docs binary, counts binary, gaps binary, hashes binary, notes binary"
PACKED_ARROW = pa.schema([("slot", pa.int32()), *((name, pa.binary()) for name in ("docs", "counts", "gaps", "hashes", "notes"))])


class Places(NamedTuple):
    """Parallel arrays, ordered by document; ``note`` is a small number at each place."""

    key: np.ndarray
    doc_id: np.ndarray
    at: np.ndarray
    hash: np.ndarray
    note: np.ndarray

    def take(self, rows: np.ndarray) -> Places:
        return Places(*(column[rows] for column in self))


def places(key, doc_id, at, hash=None, note=None) -> Places:
    """Places with arrays of zeros for what is left out."""
    zeros = np.zeros(len(at), dtype=np.uint64)
    return Places(key, doc_id, at, zeros if hash is None else hash, zeros if note is None else note)


def planes(values: np.ndarray, kind: str, kept: int | None = None) -> bytes:
    """The bytes of all values, lowest bytes first, as many of each as ``kept``."""
    raw = np.ascontiguousarray(values, dtype=kind)
    return np.ascontiguousarray(raw.view(np.uint8).reshape(len(raw), raw.itemsize)[:, :kept].T).tobytes()


def from_planes(raw: bytes, count: int, kind: str) -> np.ndarray:
    out = np.zeros((count, np.dtype(kind).itemsize), dtype=np.uint8)
    if count and raw:
        own = np.frombuffer(raw, dtype=np.uint8).reshape(-1, count)
        out[:, : len(own)] = own.T
    return out.view(kind).ravel()


def pack(found: Places, slot: np.ndarray, hash_bytes: int) -> pa.RecordBatch:
    """One row for each slot that ``found`` touches; ``hash_bytes`` low bytes of each hash are kept."""
    rows = []
    order = np.lexsort((found.at, found.key, found.doc_id, slot))
    found, slot = found.take(order), slot[order]
    cuts = np.flatnonzero(np.diff(slot)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(slot)], strict=True) if len(slot) else ():
        part = found.take(slice(low, high))
        new = np.append(True, (np.diff(part.key) != 0) | (np.diff(part.doc_id) != 0))
        first = np.flatnonzero(new)
        gaps = np.diff(part.at, prepend=0)
        gaps[first] = part.at[first]
        docs = np.column_stack([part.key[first], part.doc_id[first]]).astype(np.int64).ravel()
        rows.append((
            int(slot[low]), planes(docs, "<i8"), planes(np.diff(np.append(first, high - low)), "<u4"), planes(gaps, "<u4"),
            planes(part.hash, "<u8", hash_bytes) if hash_bytes else b"", planes(part.note, "<u4", 3) if part.note.any() else b"",
        ))
    columns = zip(*rows, strict=True) if rows else [[]] * len(PACKED_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED_ARROW, strict=True)], schema=PACKED_ARROW)


def unpack(table: pa.Table) -> Places:
    """All places of the rows of one slot or shard."""
    sizes = [len(gaps) // 4 for gaps in table.column("gaps").to_pylist()]
    out = Places(*(np.zeros(sum(sizes), dtype=kind) for kind in ("<i8", "<i8", "<i8", "<u8", "<u4")))
    low = 0
    for row, size in enumerate(sizes):
        docs, counts, gaps, hashes, notes = (table.column(name)[row].as_py() for name in PACKED_ARROW.names[1:])
        part, low = slice(low, low + size), low + size
        count = from_planes(counts, len(counts) // 4, "<u4").astype(np.int64)
        pair = from_planes(docs, 2 * len(count), "<i8").reshape(-1, 2)
        gap = from_planes(gaps, size, "<u4").astype(np.int64)
        run = np.cumsum(gap)
        first = np.cumsum(count) - count
        out.key[part], out.doc_id[part] = np.repeat(pair[:, 0], count), np.repeat(pair[:, 1], count)
        out.at[part] = run - np.repeat(run[first] - gap[first], count)
        if hashes:
            out.hash[part] = from_planes(hashes, size, "<u8")
        if notes:
            out.note[part] = from_planes(notes, size, "<u4")
    return out


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values: the run that each belongs to, and where each run begins."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.cumsum(new) - 1, np.flatnonzero(new)


def slot_of(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slots by the high half of each hash, so that the low bytes still tell hashes of a slot apart."""
    return ((hashes >> np.uint64(40)) % np.uint64(slots)).astype(np.int32)


def keyed(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int, int]:
    """Add each row's ``_key`` and ``_shard``; also return the numbers of slots and shards."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slots, shards = int(size // SLOT_BYTES + 1), int(size // SHARD_BYTES + 1)
    docs = docs.withColumn("_key", F.xxhash64(doc_id, text))
    return docs.withColumn("_shard", F.pmod("_key", F.lit(shards)).cast("int")), slots, shards


def ids(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """An integer column; NULL counts as larger than every identifier."""
    return table.column(name).cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def string_array(table: pa.Table, name: str) -> pa.Array:
    """A text column in one piece."""
    chunks = table.column(name).cast(pa.large_string()).chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], pa.large_string())
