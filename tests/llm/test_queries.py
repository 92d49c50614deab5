"""Corpus queries as they are run over a folder of tables: columns, types and rules that hold on any data."""

import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.queries import remainder
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")
COLUMNS = {
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicate_vectors: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.target_resampling: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
    queries.document_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.document_manifest: "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    queries.document_licenses: "doc_id bigint, license_sentences array<int>, licenses array<string>",
    queries.packed_sequences: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.training_order: "slot bigint, shard bigint, offset bigint, doc_ids array<bigint>, n_tokens bigint, ids_crc32 bigint",
}


@pytest.fixture(scope="module")
def found(spark):
    """Results of all queries, each computed once."""
    return {query: query(spark, FOLDER).cache() for query in COLUMNS}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_columns_and_rows(spark, found, query):
    result = found[query]
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in result.schema) == COLUMNS[query]
    key = result.columns[0]
    table = "embeddings" if key == "vec_id" else "documents"
    rows = spark.read.parquet(f"{FOLDER}/{table}.parquet")
    if query is queries.training_order:
        assert result.agg(F.min(key), F.max(key), F.count_distinct(key)).first() == (0, result.count() - 1, result.count())
    else:
        result = result.where("start = 0") if "start" in result.columns else result
        assert result.select(key).exceptAll(rows.select(key)).count() == 0 == rows.select(key).exceptAll(result.select(key)).count()


def test_remainders_are_those_of_identifiers_as_text(spark):
    rows = spark.range(95, 130).select("id", remainder("id", 5).alias("rest")).collect()
    assert all(r.rest == zlib.crc32(str(r.id).encode()) % 5 for r in rows)


def test_held_out_predictions(spark, found):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    languages = found[queries.document_languages].where("held_out").join(docs, "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.9
    scored = found[queries.document_quality]
    assert scored.where("predicted <> int(score >= 0.3) OR NOT score BETWEEN 0 AND 1").count() == 0


def test_groups_are_named_after_their_smallest_member(found):
    for query in (queries.near_duplicate_groups, queries.near_duplicate_vectors):
        key = found[query].columns[0]
        groups = found[query].groupBy("component_id").agg(F.min(key).alias("least"))
        assert groups.where("least <> component_id").count() == 0


def test_changed_documents_fail_verification(spark, found):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "text")
    changed = (remainder("doc_id", 3) == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    assert found[queries.document_manifest].join(docs, "doc_id").where(F.col("verified") == changed).count() == 0
    assert found[queries.document_manifest].select("root").distinct().count() == 1
