"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few shape statistics.  The model adds one value
per statistic, and one per selected pair of statistics, from lookup tables over
bins.  Training visits the statistics in turn, again and again, and each time
adds a small fraction of a shallow tree fitted to what is still unexplained, so
no statistic can claim what others explain as well.  Scoring is a sum of
looked-up bins, and every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from quarry.llm import words as W

FEATURES = [
    "log_words", "word_bytes", "letters", "capitals", "digits", "spaces", "line_feeds", "stops", "shouts", "bars",
    "symbols", "distinct_words", "distinct_lines", "line_words",
]

_NOT_LINE_FEED = ~W.byte_class((0x0A, 0x0A))


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


#: Bytes whose share of a text is a statistic.
_SHARES = np.column_stack([
    W.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), W.byte_class((0x41, 0x5A)), W.byte_class((0x30, 0x39)),
    ~W.NOT_SPACE, _among("\n"), _among(".,;:?"), _among("!"), _among("|"), _among("#$%&*+/<=>@[\\]^_`{}~"),
]).astype(np.float64)


def describe(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text, one row per text; all 0 for NULL and empty texts."""
    data, at = W.text_bytes(texts)
    found, lines = W.split_words(texts, W.NOT_SPACE, lower=True), W.split_words(texts, _NOT_LINE_FEED)
    size, words, rows = (np.maximum(np.diff(x), 1) for x in (at, found.first, lines.first))
    bytes_of = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(at[:-1], at[1:], strict=True)])
    shares = bytes_of @ _SHARES / size[:, None]
    return np.column_stack([
        np.log1p(np.diff(found.first)), np.diff(at) / words, shares, distinct(found.hashes(), found.first) / words,
        distinct(lines.hashes(), lines.first) / rows, np.diff(found.first) / rows,
    ])


def distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])


def shallow_tree(pull: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Fit a tree of a few leaves to bins in order; return its value in each bin.

    ``pull`` and ``weight`` are sums of first and second derivatives per bin.
    """
    cuts = [0, len(pull)]
    total, heavy = np.append(0, np.cumsum(pull)), np.append(0, np.cumsum(weight))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            at = np.arange(low + 1, high)
            if len(at):
                left, right = (total[at] - total[low], heavy[at] - heavy[low]), (total[high] - total[at], heavy[high] - heavy[at])
                whole = (total[high] - total[low]) ** 2 / (heavy[high] - heavy[low] + 1)
                gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1) - whole
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda found: found[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(pull))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        out[low:high] = (total[high] - total[low]) / (heavy[high] - heavy[low] + 1)
    return out


def quadrants(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four: its gain, and its value in each cell."""
    sums = [np.pad(grid.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for grid in (pull, weight)]
    corner = [s[1:-1, 1:-1] for s in sums]
    parts = [
        (c, s[1:-1, -1:] - c, s[-1:, 1:-1] - c, s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + c) for c, s in zip(corner, sums, strict=True)
    ]
    gain = sum(p**2 / (w + 1) for p, w in zip(*parts, strict=True))
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    value = [p[row, column] / (w[row, column] + 1) for p, w in zip(*parts, strict=True)]
    out = np.empty(pull.shape)
    out[: row + 1, : column + 1], out[: row + 1, column + 1 :], out[row + 1 :, : column + 1], out[row + 1 :, column + 1 :] = value
    return float(gain.max() - pull.sum() ** 2 / (weight.sum() + 1)), out


@dataclass
class AdditiveModel:
    """``tables[f][bin]`` per statistic and ``grids[a, b][bin, bin]`` per pair, added to ``base``."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1, by adding looked-up bins."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for own, table in zip(bins, self.tables, strict=True):
            total += table[own]
        for (a, b), grid in self.grids.items():
            total += grid[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def train(features: np.ndarray, label: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15, most_bins: int = 32) -> AdditiveModel:
    """Cyclic boosting: first the tables of single statistics, then the grids of the most useful pairs."""
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3) if len(label) else 0.5
    cuts = np.linspace(0, 1, most_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(label) else np.zeros(0) for column in features.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(label):
        return model
    bins, total = model.bins(features), np.full(len(label), model.base)

    def unexplained(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, label - p, cells), np.bincount(cell, p * (1 - p), cells)

    for _ in range(rounds):
        for own, table in zip(bins, model.tables, strict=True):
            step = rate * shallow_tree(*unexplained(own, len(table)))
            table += step
            total += step[own]
    wide = [k for k, table in enumerate(model.tables) if len(table) > 1]
    shape = {(a, b): (len(model.tables[a]), len(model.tables[b])) for a, b in combinations(wide, 2)}
    cell = {(a, b): bins[a] * n + bins[b] for (a, b), (_, n) in shape.items()}
    fit = lambda p: quadrants(*(x.reshape(shape[p]) for x in unexplained(cell[p], shape[p][0] * shape[p][1])))
    model.grids = {p: np.zeros(shape[p]) for p in sorted(shape, key=lambda p: -fit(p)[0])[:pairs]}
    for _ in range(rounds if model.grids else 0):
        for pair, grid in model.grids.items():
            step = rate * fit(pair)[1]
            grid += step
            total += step.ravel()[cell[pair]]
    return model


def with_column(docs: DataFrame, text: str, name: str, kind: DataType, compute) -> DataFrame:
    """Add a column that ``compute`` derives from a slice of whole texts."""
    docs = docs.drop(name)
    column = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(column)):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(compute(part.column(column)))], names=[*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, kind)]))


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
    sample_rows: int = 20_000,
) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row of ``docs``.

    The model learns from at most ``sample_rows`` labels (chosen by a hash of the
    identifier) for which ``learn_from``, a condition on ``doc_id``, holds.  Scores
    depend on the whole text alone.  NULL and empty texts are scored like any other
    text of no words.  Labels that are NULL or name no document are ignored;
    without any usable label every score is 0.5.  Repeated rows get equal scores,
    and rows with a NULL identifier are scored too.  A column of ``docs`` named
    ``score`` is replaced.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).dropna()
    sample = known.where(learn_from).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id").select("label", "text")  # at most sample_rows labels
    rows = with_column(labelled, "text", "features", ArrayType(DoubleType()), lambda texts: list(describe(texts))).select("label", "features").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    model = train(features, rows["label"].to_numpy())
    return with_column(docs, text, "score", DoubleType(), lambda texts: model.score(describe(texts)))
