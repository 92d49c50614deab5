"""A training corpus from raw documents: filter, de-duplicate, decontaminate, pack.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of tables.  Its result is written as Parquet and read again,
so a lost executor repeats one stage at most.

Any column may be NULL, and identifiers may repeat.  Rows count one by one, except where
near duplicates go: of rows that are equal in identifier and text, one stays.  Texts that are
NULL, empty or blank have no near duplicates, repeats or benchmark passages.  Every stage
turns an empty table into an empty one, and all but the last keep the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, near_duplicates, packing, quality, repeats
from quarry.llm.queries import default_tokenizer
from quarry.session import work_dir
from quarry.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where("score >= 0.3").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (80 % of their five-word shingles).

    Rows are told apart by a hash of identifier and text, and the smallest hash of a group stays.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    others = near_duplicates.near_duplicates(rows, doc_id="row_key").where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"))
    return rows.dropDuplicates(["row_key"]).join(others, "row_key", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go.

    Line breaks and indentation outside removed passages stay as they are.
    """
    found = repeats.remove_repeats(docs, layout=True).where("n_removed = 0 OR n_removed < n_words")
    changed, text = F.col("n_removed") > 0, F.col("kept_text")
    return found.withColumns({
        "text": F.when(changed, text).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("n_chars")),
    }).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token of the remaining documents in sequences of 1,024."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
