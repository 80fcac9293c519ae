"""Tests for the predefined corpus queries and the pipeline, run on the generated tables."""

import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows_equal, sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, with_conflicting_columns
from tests.llm.test_packing import count_sequences
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_simhash import reference_components, reference_simhash
from tillcast.llm import queries, queries_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_source_mix_counts_words_and_meets_targets(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    sizes_df = mix_df.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, data_dir, queries_sql.WORDS_PER_DOCUMENT_AND_SOURCE)
    source_stats = (
        mix_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    )
    assert all(
        abs(sampled - target) <= max_size / 2 and copies <= 3
        for _, target, sampled, max_size, copies in source_stats
    )


def test_nearest_embeddings_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        data_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )


def test_shingle_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.shingle_groups(spark, data_dir), data_dir, queries_sql.SHINGLE_GROUPS
    )


def test_embedding_codes_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.embedding_codes(spark, data_dir), data_dir, queries_sql.EMBEDDING_CODES
    )


def test_standard_negatives_match_sql(spark, data_dir):
    triplets_df = queries.standard_negatives(
        queries.read_table(spark, data_dir, "embeddings")
    )
    assert_matches_sql(triplets_df, data_dir, queries_sql.STANDARD_NEGATIVES)


def test_detected_licenses_match_substring_search(spark, data_dir):
    license_phrases = {
        "Apache": "under the Apache License",
        "CC-BY-NC": "under CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "under the MIT",
        "proprietary": "All rights reserved",
    }
    texts = dict(sql_rows(data_dir, "SELECT doc_id, text FROM documents"))
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for family, phrase in license_phrases.items()
        if phrase in text
    }
    rows = queries.document_licenses(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert (
        {(row.doc_id, family) for row in rows for family in row.licenses}
        == expected
        != set()
    )


def test_predicts_quality_on_holdout_set(spark, data_dir):
    labels = dict(sql_rows(data_dir, "SELECT doc_id, quality FROM labels"))
    rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) > 50 and sum(
        row.predicted != labels[row.doc_id] for row in rows
    ) <= 0.02 * len(rows)
    trusted_ids = {
        row.doc_id for row in queries.trusted_documents(spark, data_dir).collect()
    }
    assert trusted_ids.isdisjoint(row.doc_id for row in rows)


def test_predicts_language_on_holdout_set_without_leakage(spark, data_dir):
    documents = queries.read_table(spark, data_dir, "documents")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(documents, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang_pred != row.lang or row.rejected for row in rows
    ) <= 0.02 * len(rows)
    relabelled_df = documents.withColumn(
        "lang", F.when(queries.is_language_holdout(), "xx")
    )
    assert queries.fit_default_language_model(relabelled_df).languages == ()


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    assert_contiguous_slots(rows)
    texts = sql_rows(data_dir, "SELECT doc_id, encode(text) FROM documents")
    assert_rows_equal(
        [row[:3] for row in rows],
        [(doc_id, len(data) + 8, crc32(data)) for doc_id, data in texts],
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_simhash_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    }
    groups = [
        [n for n in fingerprints if fingerprints[n] in component]
        for component in reference_components(list(fingerprints.values()), 2)
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert len(groups) < len(fingerprints)
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_packing_wastes_less_than_two_sequences(spark, data_dir):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert count_sequences(rows, 2048) < sum(row.length for row in rows) / 2048 + 2
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    texts = sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, text in texts
    }
    assert all(
        row.ids_crc32 == crc32(token_ids[row.doc_id][row.start : row.start + 2048])
        for row in rows
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, tmp_path):
    generated_df = queries.read_table(spark, data_dir, "documents")
    docs = generated_df.unionByName(
        corpus(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    docs = with_conflicting_columns(
        docs, "score", "rejected", "fingerprint", "copies", "length"
    )
    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(
                row.doc_id
                for row in docs.collect()
                if "piece" not in row or row.piece == 0
            )
        )
    after_quality, after_language, after_dedup, after_mix, after_packing = (
        id_counts_by_stage
    )

    labels = sql_rows(data_dir, "SELECT doc_id, quality FROM labels")
    assert sum(
        (doc_id in after_quality) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    assert (
        after_language <= after_quality
        and after_language.total() > 0.98 * after_quality.total()
        and not {9001, 9002, 9004} & set(after_language)
    )
    duplicate_groups = sql_rows(
        data_dir, "SELECT list(doc_id) FROM documents GROUP BY text"
    )
    assert after_dedup < after_language and all(
        sum(after_dedup[n] for n in group) <= 1 for (group,) in duplicate_groups
    )
    assert set(after_mix) < set(after_dedup) and set(after_mix.values()) == {1, 2, 3}
    assert after_packing == after_mix
    count_sequences(docs.collect(), 2048)


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        queries.read_table(spark, data_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "sequences")]
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
