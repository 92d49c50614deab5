"""Corpus jobs with production settings: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate, embeddings, importance, language, licenses, manifest, near_duplicates, packing, quality, repeats, secret_scan,
)
from quarry.llm import training_order as shards
from quarry.session import work_dir
from quarry.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read_table(spark, tables, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document's tokens into sequences of 1,024; the vocabulary defaults to $TOKENIZER_DIR's."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remainder(column: str, divisor: int) -> Column:
    """A repeatable split of rows: CRC-32 of the identifier as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", remainder("doc_id", 4) == 2)
    return language.identify(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    held_out = remainder("doc_id", 5) == 0
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scores = quality.score_quality(docs, read_table(spark, tables, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more that occur earlier are removed."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), length=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one of each group to keep."""
    return embeddings.near_duplicates(read_table(spark, tables, "embeddings"))


def training_order(spark: SparkSession, tables: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write every document's tokens as shards in shuffled order, by default under the work folder."""
    docs = read_table(spark, tables, "documents")
    return shards.write_shards(docs, path or work_dir(spark, "shards"), tokenizer or default_tokenizer())


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document states."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", "license_sentences", "licenses")


def target_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw 5 % of those of 20 words or more."""
    found = importance.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; ``base_sha256`` covers assignments, access keys and hexadecimal numbers alone."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, ledger or work_dir(spark, "ledger"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Hash all documents per language, then check them against texts of which every third has lost its capitals."""
    docs = read_table(spark, tables, "documents")
    text = F.when(remainder("doc_id", 3) == 0, manifest.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    found = manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
