"""Draw documents that resemble a target text collection: importance resampling over hashed word runs.

Runs of one to three words are counted in a fixed number of buckets, for the whole
corpus and for the target.  A bucket's gain says how much more likely it is in
the target; a document's weight adds up the gains of all its runs.  Random noise
that depends on the identifier alone turns the highest scores into a weighted draw
without replacement.

The k-th best score is found by a distributed quickselect: random pivots split the
rows, exact counts tell between which two the k-th lies, and only those rows go
on to the next round.  The winners alone are then sorted and ranked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.order import numbered
from quarry.session import work_dir

#: Shifts of up to so many bytes take one table lookup; longer words take several.
SHIFTS = 64
PIVOTS = 32


def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The byte table of CRC-32, and tables that append 0 to ``SHIFTS`` - 1 zero bytes to each byte of a checksum."""
    step = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)
    one = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    shift = [one]
    for _ in range(1, SHIFTS):
        shift.append(step[shift[-1] & 255] ^ (shift[-1] >> 8))
    return step, np.stack(shift)


STEP, SHIFT = crc_tables()


def crc_after(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What checksums contribute to those of texts that go on for ``size`` more bytes."""
    while True:
        now = np.minimum(size, SHIFTS - 1)
        crc = SHIFT[now, 0, crc & 255] ^ SHIFT[now, 1, crc >> 8 & 255] ^ SHIFT[now, 2, crc >> 16 & 255] ^ SHIFT[now, 3, crc >> 24]
        size = size - now
        if not size.any():
            return crc


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: bytes = b"") -> np.ndarray:
    """CRC-32 of every word with ``before`` in front."""
    crc = np.full(len(starts), zlib.crc32(before) ^ 0xFFFFFFFF, dtype=np.uint32)
    long = ends - starts >= SHIFTS
    left = np.flatnonzero(~long)
    at = starts[left]
    while len(left):
        own = crc[left]
        crc[left] = STEP[(own ^ data[at]) & 255] ^ (own >> 8)
        at = at + 1
        more = at < ends[left]
        left, at = left[more], at[more]
    crc ^= np.uint32(0xFFFFFFFF)
    for word in np.flatnonzero(long):
        crc[word] = zlib.crc32(data[starts[word] : ends[word]].tobytes(), zlib.crc32(before))
    return crc


def run_buckets(found: W.Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every run length: the text of each run, and the bucket of its words joined by one space."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    size, tail = found.ends - found.starts + 1, word_crcs(found.data, found.starts, found.ends, b" ")
    crc = word_crcs(found.data, found.starts, found.ends)
    yield text, crc % np.uint32(buckets)
    for n in range(1, longest):
        crc = crc_after(crc[:-1], size[n:]) ^ tail[n:]
        whole = text[n:] == text[: len(crc)]
        yield text[n:][whole], crc[whole] % np.uint32(buckets)


def slice_words(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, W.Words]]:
    """Batches in slices of bounded size, with their words: ASCII letters (lower-cased), digits and non-ASCII characters."""
    for batch in batches:
        for low, high in W.slices(batch.column(text)):
            part = batch.slice(low, high - low)
            yield part, W.split_words(part.column(text), W.LETTERS_DIGITS, lower=True)


def bucket_counts(rows: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, found in slice_words(batches, 0):
            for _, bucket in run_buckets(found, longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    sums = rows.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[sums["bucket"]] = sums["n"]
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    all_own, all_target, n = float(own.sum()), float(target.sum()), len(own)
    ratio = [(t + 1.0) * (all_own + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(own.tolist(), target.tolist(), strict=True)]
    return np.array([floor(1000 * log(r)) for r in ratio], dtype=np.int64)


def kth_key(keys: DataFrame, k: int) -> tuple | None:
    """The ``k``-th smallest (from 1) of the rows ``(a, b)``, or None if there are fewer.

    Every round takes a few random rows of those still in question as pivots and counts
    exactly how many rows lie before, at and after each.
    """
    rounds = 0
    key = F.struct("a", "b")
    while k > 0:
        pivots = sorted({tuple(r) for r in keys.orderBy(F.xxhash64("a", "b", F.lit(rounds))).limit(PIVOTS).collect()})
        if not pivots:
            break
        marks = [F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in pivots]
        cell = 2 * F.size(F.filter(F.array(*marks), lambda p: p < key)) + F.array_contains(F.array(*marks), key).cast("int")
        for place, n in sorted(keys.groupBy(cell.alias("cell")).count().collect()):
            if k <= n:
                break
            k -= n
        else:
            break
        if place % 2:
            return pivots[place // 2]
        if place:
            keys = keys.where(key > marks[place // 2 - 1])
        if place // 2 < len(pivots):
            keys = keys.where(key < marks[place // 2])
        rounds += 1
    return None


def resample(
    docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", target_text: str = "text", percent: int = 5,
    least_words: int = 20, seed: int = 42, longest: int = 3, buckets: int = 10_000,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` per cent of those of ``least_words``.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` (runs of
    up to ``longest`` words), ``weight``, ``score`` (the weight with noise, in
    thousandths) and ``rank``, from 1 for the best of the drawn; NULL if not drawn.

    ``doc_id`` must be an integer column; rows without one share their noise and come
    last among equal scores.  NULL, empty and wordless texts have weight 0 and are never
    drawn.  Repeated rows are documents of their own, ranked next to each other.
    An empty target or corpus is smoothed like any other.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in slice_words(batches, 1):
            runs, weight = (np.zeros(part.num_rows, dtype=np.int64) for _ in range(2))
            for row, bucket in run_buckets(found, longest, buckets):
                runs += np.bincount(row, minlength=part.num_rows)
                weight += np.bincount(row, gain[bucket], minlength=part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, (np.diff(found.first), runs, weight))], names=["doc_id", "n_words", "n_features", "weight"]
            )

    weighed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / 2**32)))
    path = work_dir(docs.sparkSession, "scored")
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)

    order = F.struct((-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("b"))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    last = kth_key(scored.where(able).select(order["a"].alias("a"), order["b"].alias("b")), drawn)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    wins = able & (order <= F.struct(F.lit(last[0]).cast("long").alias("a"), F.lit(last[1]).cast("long").alias("b")))
    winners = numbered(scored.where(wins).withColumn("all", F.lit(0)), "all", [order], "place").drop("all")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return winners.withColumn("rank", rank).drop("place").unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))
