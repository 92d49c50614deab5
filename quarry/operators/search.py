"""A stored word index over text files, and ranked searches answered from it.

The index holds one row per file and word with the word's occurrences, in folders by a
checksum of the word and sorted by word within them.  A search reads only the
folders of its words, and of those only the parts that hold them.  Files are ranked by
BM25: rare words count more, repeated ones ever less, and long files are discounted.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.wordcount import word_counts_by_path
from quarry.sources.tables import distributed_values

#: Folders of an index; more of them make a search in a very large index read less.
FOLDERS = 64

WORDS_SCHEMA = "path string, word string, cnt long, folder int"

#: How soon further occurrences stop to matter, and how much long files are discounted.
SATURATION, LENGTH_DISCOUNT = 1.2, 0.75


def build_index(lines: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Store the index of ``lines`` (``path, line``) at ``path``, a new folder.

    Adaptive execution splits the folder of a word that most files hold over several tasks.
    """
    counts = word_counts_by_path(lines).withColumn("folder", F.pmod(F.crc32("word"), F.lit(folders)).cast("int"))
    placed = counts.hint("rebalance", F.col("folder")).sortWithinPartitions("folder", "word")
    placed.write.partitionBy("folder").parquet(f"{path}/words")
    stored = lines.sparkSession.read.schema(WORDS_SCHEMA).parquet(f"{path}/words")
    sizes = stored.groupBy("path").agg(F.sum("cnt").alias("n_words"))
    sizes.withColumn("folders", F.lit(folders)).write.parquet(f"{path}/files")


def search(spark: SparkSession, index: str, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best files of each search: ``search, rank, path, score``.

    A file matches if it holds any word of the search.  Words are runs of ASCII letters in
    any case; a search without any, or one that no file matches, has no rows.  Scores are
    rounded to 6 decimals, and ties go to the smaller path.
    """
    files = spark.read.parquet(f"{index}/files")
    corpus = files.agg(F.count("*").alias("n"), F.avg("n_words").alias("mean"), F.max("folders").alias("folders")).first()
    asked = [(text, word) for text in dict.fromkeys(searches) for word in sorted({w.lower() for w in re.findall("[A-Za-z]+", text)})]
    words = sorted({word for _, word in asked})
    places = sorted({zlib.crc32(word.encode()) % (corpus["folders"] or 1) for word in words})
    found = spark.read.schema(WORDS_SCHEMA).parquet(f"{index}/words").where(F.col("folder").isin(places) & F.col("word").isin(words))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.ln(1 + (F.lit(corpus["n"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    discount = 1 - LENGTH_DISCOUNT + LENGTH_DISCOUNT * F.col("n_words") / F.lit(corpus["mean"])
    weight = rarity * (SATURATION + 1) * F.col("cnt") / (F.col("cnt") + SATURATION * discount)
    best = Window.partitionBy("search").orderBy(F.desc("score"), "path")
    return (
        found.join(holders, "word")
        .join(files, "path")
        .join(distributed_values(spark, asked, "search string, word string"), "word")
        .groupBy("search", "path")
        .agg(F.round(F.sum(weight), 6).alias("score"))
        .withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("search", "rank", "path", "score")
    )
