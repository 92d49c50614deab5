"""Write tokenised documents as shards in a shuffled, reproducible training order.

Tokens of consecutive documents are cut into sequences of one length.  A keyed
Feistel permutation gives every sequence its slot in the training order; slots
beyond the number of sequences are permuted again until they fall inside
(cycle-walking), so the order has no gaps and needs no table.  Each shard holds a
range of slots with a fixed number of bytes per sequence: a reader finds a slot
by arithmetic alone and can resume anywhere.  The first copy of
the sequences and the shuffle hold all tokens too, so both are compressed more than usual.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarry.llm.tokens import encode
from quarry.llm.words import mix
from quarry.session import work_dir

SEQUENCES = "part long, row long, doc_ids array<long>, n_tokens long, ids_crc32 long, tokens binary"

#: How the first copy is compressed: it is written and read once, so a higher level pays.
STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}


def feistel(index: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of ``0 .. count - 1`` that depends on ``key``, applied to ``index``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for step in range(rounds):
            left, right = right, left ^ (mix(right, np.uint64((key + 0x51ED27 * step) % 2**64)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Sequences of ``length`` tokens, numbered within each task; each batch's last one is padded with ``end_id``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, len(batch), 2000):
                ids = [encode(tokenizer, text, end_id) for text in batch["text"].iloc[low : low + 2000]]
                ends, own = np.cumsum([len(i) for i in ids]), np.concatenate(ids)
                if own.max() > np.iinfo(np.uint16).max:
                    raise ValueError(f"{tokenizer} has token identifiers that don't fit into 16 bits")
                names, rows = batch["doc_id"].iloc[low : low + 2000].tolist(), []
                for start in range(0, len(own), length):
                    piece = own[start : start + length]
                    first, last = np.searchsorted(ends, [start, start + len(piece) - 1], side="right")
                    raw = np.pad(piece, (0, length - len(piece)), constant_values=end_id).astype("<u2").tobytes()
                    held = [None if pd.isna(name) else int(name) for name in names[first : last + 1]]
                    rows.append((part, row, held, len(piece), zlib.crc32(raw), raw))
                    row += 1
                yield pd.DataFrame(rows, columns=["part", "row", "doc_ids", "n_tokens", "ids_crc32", "tokens"])

    return docs.mapInPandas(cut, SEQUENCES)


@F.pandas_udf(BinaryType())
def deflated(tokens: pd.Series) -> pd.Series:
    return tokens.map(zlib.compress)


@F.pandas_udf(BinaryType())
def inflated(tokens: pd.Series) -> pd.Series:
    return tokens.map(zlib.decompress)


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024, end_id: int = 0,
    key: int = 0, shard_sequences: int = 8192,
) -> DataFrame:
    """Write all documents' tokens under ``path``, a new folder, and return where each sequence is.

    Slot ``s`` stands in the one file of folder ``shard=<s // shard_sequences>``, at
    byte ``(s % shard_sequences) * (2 * length + 1)``: ``length`` little-endian
    unsigned 16-bit identifiers and a line feed.  ``end_id`` follows each document
    and pads short sequences.  Returns per sequence ``slot``, ``shard``, ``offset``
    (in bytes), ``doc_ids`` (the documents it holds tokens of, in order),
    ``n_tokens`` without padding, and ``ids_crc32`` of its identifiers as stored.

    NULL and empty texts are one ``end_id``.  Repeated rows are written as often as
    they occur.  An empty table writes no shards.  A vocabulary of
    more than 65,536 entries is an error, and ``doc_id`` must be an integer column.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    stored = work_dir(spark, "sequences")
    sequences(docs, tokenizer, length, end_id).write.options(**STORED).parquet(stored)
    found = spark.read.parquet(stored)
    parts = found.groupBy("part").count().orderBy("part").toPandas()  # one row per task
    count = int(parts["count"].sum())
    base = pd.Series(parts["count"].cumsum().to_numpy() - parts["count"].to_numpy(), parts["part"], dtype="int64")

    @F.pandas_udf("long")
    def slot(part: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(feistel(part.map(base).to_numpy(dtype=np.int64) + row.to_numpy(), count, key))

    placed = found.withColumn("slot", slot("part", "row")).withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    (
        placed.select("shard", "slot", deflated("tokens").alias("tokens"))
        .repartition("shard")
        .select("shard", "slot", inflated("tokens").cast("string").alias("value"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "value")
        .write.partitionBy("shard")
        .text(path, lineSep="\n")
    )
    offset = F.col("slot") % shard_sequences * (2 * length + 1)
    return placed.select("slot", "shard", offset.alias("offset"), "doc_ids", "n_tokens", "ids_crc32")


def read_shards(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None, length: int = 1024, shard_sequences: int = 8192
) -> DataFrame:
    """Sequences from slot ``start`` up to, but without, slot ``end``: ``slot, ids``, in any order.

    Only the shards that hold these slots are read, so a run that stopped resumes where
    it was; sort by ``slot`` to follow the training order.  ``length`` and
    ``shard_sequences`` must be those of ``write_shards``; a shard that doesn't consist of
    whole sequences is an error.  Slots that don't exist are left out, and a folder
    without shards has no sequences.  Each task holds one shard at a time.
    """
    stride, first = 2 * length + 1, F.col("shard").cast("long") * shard_sequences
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # there are no files
        files = files.withColumn("shard", F.lit(0))
    held = files.where(F.col("shard") >= start // shard_sequences)
    if end is not None:
        held = held.where(F.col("shard") <= (end - 1) // shard_sequences)
    broken = F.raise_error(F.concat(F.col("path"), F.lit(f" doesn't consist of sequences of {length} tokens")))
    count = F.when(F.col("length") % stride == 0, (F.col("length") / stride).cast("int")).otherwise(broken.cast("int"))
    low = F.greatest(F.lit(start) - first, F.lit(0))
    high = F.least(count, F.lit(end) - first) if end is not None else count
    places = F.filter(F.sequence(F.lit(0), count), lambda n: (n >= low) & (n < high))
    cut = F.transform(places, lambda n: F.struct((first + n).alias("slot"), F.substring(F.col("content"), n * stride + 1, F.lit(2 * length)).alias("tokens")))

    @F.pandas_udf("array<int>")
    def ids(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda raw: np.frombuffer(raw, "<u2").astype(np.int32))

    return held.select(F.inline(cut)).select("slot", ids("tokens").alias("ids"))
