"""Word counts over lines of text.

The plan is the classic one - tokenize, explode, partial count per task,
shuffle on the word, final count - and runs entirely inside Spark's generated
code.  Partial aggregation means a very frequent word sends one row per task
through the shuffle, so skew in word frequencies does not concentrate data.

Lines come from any DataFrame with a ``line`` column (a table of lines, or
``quarry.sources.text.read_text_folder`` over a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import apostrophe_free_words, letter_runs, raw_tokens

LETTERS = "letters"
APOSTROPHE = "apostrophe"


def words(lines: DataFrame, mode: str = LETTERS, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, in column ``word``.

    ``mode='letters'``: lower-cased runs of ASCII letters (``Don't`` -> don, t).
    ``mode='apostrophe'``: lower-case, delete ASCII apostrophes, then runs of
    a-z (``Don't`` -> dont).
    """
    if mode == LETTERS:
        exploded = lines.select(*keep, F.explode(letter_runs(line)).alias("_w"))
        return exploded.select(*keep, F.lower("_w").alias("word"))
    if mode == APOSTROPHE:
        return lines.select(*keep, F.explode(apostrophe_free_words(line)).alias("word"))
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def word_counts(lines: DataFrame, mode: str = LETTERS, line: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of every distinct word over all lines."""
    return words(lines, mode, line).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_by_path(lines: DataFrame, path: str = "path", line: str = "line", mode: str = LETTERS) -> DataFrame:
    """``path, word, cnt``: word occurrences per file.

    Grouping on (path, word) spreads one very large file over many reducers.
    """
    return (
        words(lines, mode, line, keep=(path,))
        .groupBy(path, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words(lines: DataFrame, k: int = 20, mode: str = LETTERS, line: str = "line") -> DataFrame:
    """``rank, word, cnt`` for the ``k`` most frequent words, ties by word.

    The limit plans as a per-task top-k; only ``k`` rows per task reach the
    final ranking.
    """
    top = word_counts(lines, mode, line).orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("word"))).cast("int")
    return top.select(rank.alias("rank"), "word", "cnt")


def file_keywords(lines: DataFrame, k: int = 10, path: str = "path", line: str = "line") -> DataFrame:
    """The ``k`` words that set each file apart: ``path, rank, word, cnt, n_files, weight``.

    ``weight`` is ``cnt * ln(N / n_files)``, rounded to 6 decimals, where ``n_files``
    of the ``N`` files with any word hold the word.  Ties go to the smaller word.
    Each task keeps its best ``k`` words of a file before the final ranking.
    """
    counts = word_counts_by_path(lines, path, line)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = words(lines, LETTERS, line, keep=(path,)).agg(F.count_distinct(F.struct(path))).scalar()
    weight = F.round(F.col("cnt") * F.ln(files / F.col("n_files")), 6)
    rank = F.row_number().over(Window.partitionBy(path).orderBy(F.desc("weight"), F.asc("word"))).cast("int")
    return (
        counts.join(spread, "word")
        .withColumn("weight", weight)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(path, "rank", "word", "cnt", "n_files", "weight")
    )


def distinct_words_approx(
    lines: DataFrame, mode: str = LETTERS, line: str = "line", lg_config_k: int = 16
) -> DataFrame:
    """One row: exact ``n_words`` and estimated ``distinct_words``.

    Each task folds its words into one HyperLogLog sketch (DataSketches) and
    only the sketches, a few kilobytes each, are merged; the vocabulary itself
    is never shuffled.  ``lg_config_k=16`` gives a relative standard error of
    about 0.4%, well inside 2%.
    """
    return words(lines, mode, line).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).alias("distinct_words"),
    )


def raw_token_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, cnt`` over raw space-separated tokens (case, punctuation, empties kept)."""
    return (
        lines.select(F.explode(raw_tokens(line)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
