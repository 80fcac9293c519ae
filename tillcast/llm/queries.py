"""Predefined corpus queries that run the operators with default settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.jaccard import SimilarityConfig, jaccard_groups
from tillcast.llm.language import LanguageModel, fit_language_model, identify_languages
from tillcast.llm.licenses import find_licenses, fit_license_model, summarize_licenses
from tillcast.llm.mixing import cycled_weights, plan_mix
from tillcast.llm.negatives import MiningConfig, mine_hard_negatives
from tillcast.llm.packing import pack_pieces
from tillcast.llm.quality import score_quality
from tillcast.llm.search import top_k_search
from tillcast.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tillcast.llm.simhash import near_duplicate_groups
from tillcast.llm.texts import text_bytes
from tillcast.llm.tokens import tokenize_pieces
from tillcast.llm.vector_codes import encode_vectors, fit_codebooks, with_label_error
from tillcast.llm.vectors import quantize
from tillcast.llm.winnowing import compare_texts
from tillcast.runtime import work_folder

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
QUERY_SPACING, NEIGHBOURS = 50, 5
MIN_QUALITY = 0.3
NUM_SHARDS = 24
KEY_BYTES = 8
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=4, threshold=0.85)
CODE_SCALE = 1024
CODE_BYTES = 4
CODEBOOK_ENTRIES = 256
CODEBOOK_STEPS = 4
ANCHOR_STRIDE = 100
MINING_CONFIG = MiningConfig(positives=5, negatives=10, min_share=0.3, max_share=0.9)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_hex(value: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", value)


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents whose quality labels are held out from training."""
    return _in_fold(5, 0)


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language identification training."""
    return _in_fold(4, 2)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``labels`` rows marked as good, excluding the holdout set. Negative labels are not used."""
    return read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_quality_holdout()
    )


def fit_default_language_model(documents_df: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return fit_language_model(documents_df.filter(~is_language_holdout()))


def plan_default_mix(documents_df: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, assigning source weights 5, 2 and 1 round-robin."""
    return plan_mix(documents_df, cycled_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def build_default_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces with token ID checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize_pieces(documents_df, tokenizer_path, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    plan_df = plan_default_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product of the quantised vectors."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    documents_df = read_table(spark, data_dir, "documents")
    return summarize_licenses(
        documents_df, find_licenses(documents_df, fit_license_model(documents_df))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        trusted_documents(spark, data_dir),
        ["doc_id"],
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 equally weighted shards, and return each record's location and its shard if a 25th were added.

    The ``law`` column names the layout's guarantee: placement depends only on the key.
    """
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), [1] * NUM_SHARDS
    )
    return write_shards(sharded_df, work_folder(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes("text")).cast("long") + KEY_BYTES).alias("size"),
        F.crc32(text_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1] * (NUM_SHARDS + 1)).alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn("fingerprint", as_hex("fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        build_default_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and the holdout and rejection flags."""
    documents_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents_df, fit_default_language_model(documents_df)
    )
    return predictions_df.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def revision_report(texts_df: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and compare ``text`` with ``edited_text`` and ``next_text``."""
    compared_df = compare_texts(
        texts_df,
        {"edited": "edited_text", "next": "next_text"},
        encoded=("text", "edited_text"),
    )
    return compared_df.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(text_bytes("edited_text"), 256).alias("edited_sha256"),
        *[
            F.col(name)["encoded"].alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ],
        "near_edited",
        "near_next",
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and near-duplicate group, at a Jaccard threshold of 0.85."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantisation error, its label's error, and the codebook digest."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", "label", quantize("embedding", CODE_SCALE).alias("vector")
    )
    codebooks = fit_codebooks(vectors_df, CODE_BYTES, CODEBOOK_ENTRIES, CODEBOOK_STEPS)
    return with_label_error(
        encode_vectors(vectors_df, codebooks).drop("vector")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def standard_negatives(embeddings_df: DataFrame) -> DataFrame:
    """For every 100th embedding, mine five positives, each with ten negatives at 30% to 90% of its score."""
    vectors_df = embeddings_df.select(
        "vec_id", "label", quantize("embedding").alias("vector")
    )
    return mine_hard_negatives(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % ANCHOR_STRIDE == 0),
        MINING_CONFIG,
    )
