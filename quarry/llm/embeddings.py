"""Near-duplicate embeddings, found in the cells of a spherical k-means.

Every vector lives in the cell of its nearest centre, and also visits each other
cell that could hold a similar vector, which follows from its distance to the plane
between the two centres.  Within a cell, blocks of visitors and inhabitants are
compared by matrix products.  Equal vectors are compared once, with their count.

The number of cells grows with the vectors.  Centres form a tree of two levels, the
lower one fitted by tasks, each to the vectors around one upper centre.  Vectors of
different lengths are never similar and have trees of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components, forest
from quarry.session import checkpoint_root

BLOCK, PRODUCT_ROWS = 4096, 1024
#: Vectors that the upper centres are fitted to, and vectors for each lower centre.
SAMPLE, SAMPLE_EACH = 16_384, 24
#: Centres are sent to every task; cells get larger once there are more than fit in here.
CENTRE_BYTES = 64 << 20


def unit(column) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit centres; each new first centre is drawn far from those before it."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.integers(len(vectors), size=1)]
    nearest = vectors @ centres[0]
    while len(centres) < min(cells, len(vectors)):
        far = np.maximum(1 - nearest, 0)
        if far.sum() < 1e-9:
            break
        new = vectors[rng.choice(len(vectors), p=far / far.sum())]
        centres, nearest = np.vstack([centres, new]), np.maximum(nearest, vectors @ new)
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, home, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, total / np.maximum(size, 1e-9), centres)
    return centres


def visited(vectors: np.ndarray, centres: np.ndarray, cosine: float, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, and flags of all those that a vector as similar as ``cosine`` may be nearest to.

    Similar vectors differ by a step of known length.  Of a step in a random direction, the part towards
    another centre is rarely more than ``spread`` deviations; where that is more than the whole step, nothing is missed.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(1 - cosine**2) * min(1.0, spread / np.sqrt(vectors.shape[1]) / max(cosine, 1e-9))
    return home, near.max(axis=1)[:, None] - near <= apart[home] * reach + 1e-9


class Cells:
    """A tree of centres for vectors of one length; ``lower[i]`` are those around upper centre ``i``."""

    def __init__(self, upper: np.ndarray, lower: dict[int, np.ndarray]):
        self.upper = upper
        self.lower = [lower.get(i, upper[i : i + 1]) for i in range(len(upper))]
        self.first = np.cumsum([0, *map(len, self.lower)])

    def place(self, vectors: np.ndarray, cosine: float, spread: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """The cell of each vector, and all cells that it visits."""
        top, near = visited(vectors, self.upper, cosine, spread)
        home, rows, cells = np.zeros(len(vectors), dtype=np.int64), [], []
        for i in np.flatnonzero(near.any(axis=0)):
            guests = np.flatnonzero(near[:, i])
            own, visits = visited(vectors[guests], self.lower[i], cosine, spread)
            inside = top[guests] == i
            home[guests[inside]] = self.first[i] + own[inside]
            row, cell = np.nonzero(visits)
            rows.append(guests[row])
            cells.append(self.first[i] + cell)
        row, cell = np.concatenate(rows), np.concatenate(cells)
        cell = cell[np.argsort(row, kind="stable")]
        return home, np.split(cell, np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def fit_cells(once: DataFrame, size: int, count: int, cell_rows: int) -> Cells:
    """Centres for the ``count`` distinct vectors of length ``size``, about ``cell_rows`` to a cell."""
    rows = once.where(F.col("size") == size)
    cells = int(np.clip(count // cell_rows, 1, CENTRE_BYTES // (8 * size)))
    upper = spherical_kmeans(unit(rows.orderBy("k1").limit(SAMPLE).select("vector").toArrow().column("vector")), int(np.ceil(np.sqrt(cells))))
    each = cells // len(upper)
    if each < 2:
        return Cells(upper, {})

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("top", pa.array((unit(batch.column(0)) @ upper.T).argmax(axis=1)))

    def fit(table: pa.Table) -> pa.Table:
        centres = spherical_kmeans(unit(table.column("vector")), each)
        return pa.table({"top": table.column("top")[: len(centres)], "centre": pa.array(list(centres), pa.list_(pa.float64()))})

    share = F.pmod("k1", F.lit(cell_rows)) < SAMPLE_EACH  # about so many vectors for each cell
    sample = rows.where(share).select("vector").mapInArrow(homes, "vector array<double>, top long")
    found = sample.groupBy("top").applyInArrow(fit, "top long, centre array<double>").toArrow()
    top = np.asarray(found.column("top"))
    centres = np.asarray(found.column("centre").combine_chunks().flatten()).reshape(-1, size)
    return Cells(upper, {int(i): centres[top == i] for i in np.unique(top)})


def compare(table: pa.Table, cosine: float) -> pa.Table:
    """Count each visitor's similar inhabitants, and link them by a spanning forest."""
    node, copies, lives = (np.asarray(table.column(c)) for c in ("node", "copies", "lives"))
    vectors = unit(table.column("vector"))
    x, y = np.flatnonzero(~lives), np.flatnonzero(lives)
    found = [np.nonzero(vectors[x[low : low + PRODUCT_ROWS]] @ vectors[y].T >= cosine) for low in range(0, len(x), PRODUCT_ROWS)]
    a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *part]) for part in ([k * PRODUCT_ROWS + rows for k, (rows, _) in enumerate(found)], [c for _, c in found]))
    other = node[x[a]] != node[y[b]]
    a, b = x[a[other]], y[b[other]]
    count = np.bincount(a, copies[b], minlength=len(node)).astype(np.int64)
    names, back = np.unique(node, return_inverse=True)
    root = forest(back[a], back[b], len(names))
    child, linked = np.flatnonzero(root != np.arange(len(root))), np.flatnonzero(count)
    return pa.table({
        "a": np.append(names[child], node[linked]),
        "b": pa.array(np.append(names[root[child]], 0 * linked), mask=np.arange(len(child) + len(linked)) >= len(child)),
        "links": np.append(0 * child, count[linked]),
    })


def near_duplicates(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, cell_rows: int = 1024, spread: float = 4.0) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` and keep one of each group.

    Returns one row per row of ``rows``: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest identifier reachable by links), and
    ``kept``, which is true for the row that the group is named after.

    ``vec_id`` must be an integer column.  Vectors that are NULL, empty or all 0,
    or hold NULL or non-finite components are linked with nothing; so are rows with a
    NULL identifier, which are always kept.  Vectors of different lengths are never
    linked, repeated rows always.

    Centres are fitted to a sample; all vectors are compared.  ``spread`` says how far beyond
    the border of its cell a vector looks for similar ones, in standard deviations of a
    random direction; with the default, less than one link in ten thousand is missed.  Infinity
    finds all, at the price of many more comparisons if vectors form no clusters.
    """
    checkpoint_root(rows.sparkSession)
    exact = rows.schema[vector].dataType.simpleString() != "array<float>"  # single precision takes half the room
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("size", F.when(sound & F.col("vec_id").isNotNull(), F.size("vector")))
    keys = [F.when(F.col("size") > 0, F.xxhash64(v)) for v in ("vector", F.reverse("vector"))]
    rows = rows.withColumns(dict(zip(("k1", "k2"), keys, strict=True)))
    once = rows.where("k1 IS NOT NULL").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("size").alias("size")
    ).checkpoint()
    lengths = once.groupBy("size").count().where(F.col("count") > cell_rows).collect()  # all others are one cell each
    trees = {size: fit_cells(once, size, count, cell_rows) for size, count in lengths}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(3))
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                home, cells = np.zeros(len(part), dtype=np.int64), [[0]] * len(part)
                if size in trees:
                    home, cells = trees[size].place(unit(part.column(2)), cosine, spread)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(cells, pa.list_(pa.int64()))], names=[*part.schema.names, "home", "visits"])

    placed = once.select("node", "copies", "vector", "size").mapInArrow(
        place, "node long, copies long, vector array<double>, size int, home long, visits array<long>"
    ).withColumn("vector", F.col("vector").cast("array<double>" if exact else "array<float>")).checkpoint()
    guests = placed.select("node", "copies", "vector", "size", F.explode("visits").alias("cell"), F.lit(False).alias("lives"))
    members = guests.unionByName(placed.select("node", "copies", "vector", "size", F.col("home").alias("cell"), F.lit(True).alias("lives")))
    blocks = members.groupBy("size", "cell").agg(
        *(F.ceil(F.count_if(F.col("lives") == side) / BLOCK).alias(n) for n, side in (("guests", False), ("homes", True)))
    )
    member = members.join(blocks, ["size", "cell"]).where("homes > 0")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("lives"), F.col("homes")).otherwise(F.col("guests")))
    across = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("lives"), F.col("guests")).otherwise(F.col("homes")) - 1))
    found = (
        member.withColumns({"own": own, "across": across})
        .select("size", "cell", *(F.when(F.col("lives"), a).otherwise(b).alias(n) for n, a, b in (("y", F.col("own"), F.col("across")), ("x", F.col("across"), F.col("own")))), "node", "copies", "vector", "lives")
        .groupBy("size", "cell", "x", "y")
        .applyInArrow(lambda table: compare(table, cosine), "a long, b long, links long")
        .checkpoint()
    )
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("b IS NOT NULL").select("a", "b"))
    known = once.select("k1", "k2", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    return rows.select("vec_id", "k1", "k2").join(known, ["k1", "k2"], "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "node", "vec_id"), F.lit(True)).alias("kept"),
    )
