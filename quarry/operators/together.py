"""Which movies are liked by the same users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root
from quarry.sources.text import number_rows

#: Pairs that one row of users' likes is split into at most, and pairs that a task holds at once.
PAIRS_EACH, PAIRS_TOGETHER = 1 << 20, 1 << 22

#: Tasks that lists are paired in, for each core: lists are small, but pairing them is not, so their size must not decide.
TASKS_PER_CORE = 4


def listed_pairs(rows: list[tuple[np.ndarray, int, int]]) -> np.ndarray:
    """Each list's places ``low`` to ``high`` paired with all later ones, a pair being one number: ``first << 32 | second``."""
    lists, low, high = zip(*rows, strict=True)
    sizes = np.array([len(liked) for liked in lists])
    movies, ends = np.concatenate(lists).astype(np.int64), np.repeat(np.cumsum(sizes), sizes)
    at = np.arange(len(movies))
    place = at - ends + np.repeat(sizes, sizes)
    later = np.where((place >= np.repeat(low, sizes)) & (place < np.repeat(high, sizes)), ends - at - 1, 0)
    second = np.arange(later.sum()) + np.repeat(at + 1 - np.cumsum(later) + later, later)
    return np.repeat(movies << 32, later) | movies[second]


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pairs in lists of movie numbers and deal them to ``blocks``: all counts of a pair go to the same block.

    The places ``low`` to ``high`` of a list are paired with later ones.  A row holds many pairs with their counts.
    """
    waiting, total, blocks = [], 0, 1

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(listed_pairs(waiting), return_counts=True)
        mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        block = (mixed % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
        order = np.argsort(block, kind="stable")
        found, starts = np.unique(block[order], return_index=True)
        places = pa.array(np.append(starts, len(pairs)), pa.int32())
        columns = [pa.array(found, pa.int32()), *(pa.ListArray.from_arrays(places, pa.array(x[order], kind)) for x, kind in ((pairs, pa.int64()), (n, pa.int64())))]
        return pa.RecordBatch.from_arrays(columns, names=["block", "pairs", "n"])

    for batch in batches:
        for liked, low, high, dealt in zip(*(batch.column(k) for k in range(4)), strict=True):
            liked, low, high, blocks = np.asarray(liked.values), low.as_py(), high.as_py(), dealt.as_py()
            waiting.append((liked, low, high))
            total += (min(high, len(liked)) - low) * (len(liked) - low)
            if total >= PAIRS_TOGETHER:
                yield counted()
                waiting, total = [], 0
    if waiting:
        yield counted()


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each pair in a block: ``a``, ``b`` and ``n_both``, for pairs counted ``least`` times or more."""
    held = [(batch.column("pairs").flatten().to_numpy(), batch.column("n").flatten().to_numpy(), batch.column("least")[0].as_py()) for batch in batches if len(batch)]
    if held:
        pairs, n = (np.concatenate([x[k] for x in held]) for k in range(2))
        order = np.argsort(pairs)
        pairs, starts = np.unique(pairs[order], return_index=True)
        n = np.add.reduceat(n[order], starts)
        pairs, n = pairs[n >= held[0][2]], n[n >= held[0][2]]
        yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], names=["a", "b", "n_both"])


def liked_together(
    ratings: DataFrame, threshold: float = 4.0, k: int = 10, least: int = 2, user: str = "user_id", item: str = "movie_id", rating: str = "rating"
) -> DataFrame:
    """For every movie, the ``k`` others whose likers overlap most with its own.

    A user likes a movie that they rated above ``threshold`` at least once.  ``similarity`` is the
    share of those who like both among those who like either; pairs with fewer than ``least``
    common likers don't count.  Returns ``movie_id``, ``rank``, ``other_id``, ``n_both`` and ``similarity``.

    Each user's likes become one list, no longer than the catalog.  A long list is dealt to many
    tasks, each of which pairs a part of it with the rest.  Most pairs have a single liker: they
    are counted in blocks, as many as the pairs need, and only those that count become rows.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    liked = ratings.where((F.col(rating) > threshold) & F.col(item).isNotNull() & F.col(user).isNotNull())
    liked = liked.select(F.col(user).alias("user"), F.col(item).cast("long").alias("movie")).distinct()
    likers = liked.groupBy("movie").agg(F.count("*").alias("likers")).where(F.col("likers") >= least)
    likers = number_rows(likers.checkpoint(), name="number")
    lists = liked.join(likers, "movie").groupBy("user").agg(F.array_sort(F.collect_list(F.col("number").cast("int"))).alias("liked"))
    lists = lists.where(F.size("liked") > 1).select("liked", F.size("liked").cast("long").alias("size")).checkpoint()
    blocks = (lists.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0) // PAIRS_TOGETHER + 1
    step = F.greatest(F.lit(1), F.floor(F.lit(PAIRS_EACH) / F.col("size"))).cast("int")
    parts = lists.withColumn("low", F.explode(F.sequence(F.lit(0), F.size("liked") - 1, step)))
    parts = parts.select("liked", "low", (F.col("low") + step).alias("high"), F.lit(int(blocks)).alias("blocks"))
    spread = parts.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, F.xxhash64("liked", "low"))
    counted = spread.mapInArrow(count_pairs, "block int, pairs array<long>, n array<long>").repartitionById(int(blocks), "block")
    pairs = counted.withColumn("least", F.lit(least)).mapInArrow(add_counts, "a long, b long, n_both long")
    likers = likers.hint("shuffle_hash")  # Spark takes the pairs for as small as the lists and would broadcast them
    known = pairs.join(likers.toDF("one", "ones", "a"), "a").join(likers.toDF("two", "twos", "b"), "b")
    similar = known.select("one", "two", "n_both", (F.col("n_both") / (F.col("ones") + F.col("twos") - F.col("n_both"))).alias("similarity"))
    ways = F.array(F.struct(F.col("one").alias("movie_id"), F.col("two").alias("other_id")), F.struct(F.col("two").alias("movie_id"), F.col("one").alias("other_id")))
    both = similar.select(F.inline(ways), "n_both", "similarity")
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("n_both"), "other_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("movie_id", "rank", "other_id", "n_both", "similarity")
