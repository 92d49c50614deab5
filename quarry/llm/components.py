"""Connected components of links, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

LINKS_PER_TASK = 1 << 20


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """Hang each node's neighbours ``b`` on the smallest node around ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by as few that connect the same nodes; a node without others keeps one with itself."""
    parts = [np.column_stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
    if parts:
        nodes, ends = np.unique(np.concatenate(parts), return_inverse=True)
        ends = ends.reshape(-1, 2)
        root = forest(ends[:, 0], ends[:, 1], len(nodes))
        kept = np.flatnonzero((root != np.arange(len(root))) | (np.bincount(root, minlength=len(root)) == 1))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(nodes[root[kept]])], names=["a", "b"])


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map every node in ``links`` (integers ``a`` and ``b``) to the smallest node reachable from it.

    Returns ``node`` and ``component``.  Each round first replaces the links within
    every partition by a spanning forest, in partitions of about ``links_per_task``.
    Then it hangs neighbours on the smallest node known so far, first larger
    neighbours, then smaller ones, so the number of links never grows and a few
    rounds do, also for long chains.  Links that fit one partition need no such round.
    Links of a node with itself are kept as single nodes.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").mapInArrow(contract, "a long, b long").checkpoint()
    single = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links, before = links.where("a <> b"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, tasks = state, state[0] // links_per_task + 1
        links = links.coalesce(tasks).mapInArrow(contract, "a long, b long").checkpoint()
        if tasks == 1:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = smallest_neighbour(large)
        small = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(hung.select("a", F.col("m").alias("b")))
        links = small.distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).unionByName(single)
    return found.groupBy("node").agg(F.min("component").alias("component"))


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest index linked to each of ``nodes`` indexes, directly or not, within one task."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        new = np.minimum(new, new[root])
        if np.array_equal(new, root):
            return root
        root = new
