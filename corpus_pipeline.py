"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables.
All stages except the last return input rows unmodified. See the operator docstrings for the handling of nulls,
empty texts and duplicate rows; every stage accepts an empty corpus. Each stage processes a very long text in a
single task and needs up to about 50 bytes of memory per character; only packing splits it into pieces.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import queries
from tillcast.llm.language import drop_unidentified
from tillcast.llm.mixing import apply_mix
from tillcast.llm.packing import assemble_sequences, pack_pieces
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.runtime import work_folder
from tillcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using a classifier trained on ``docs`` and the trusted documents in ``labels``."""
    return drop_low_quality(
        docs, queries.trusted_documents(spark, sf_dir), queries.MIN_QUALITY
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or do not confidently match one of the corpus's labelled languages."""
    return drop_unidentified(docs, queries.fit_default_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to its target word count."""
    return apply_mix(docs, queries.plan_default_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ``ids`` and its position in a sequence."""
    packed_df = pack_pieces(queries.build_default_pieces(docs), queries.SEQUENCE_LENGTH)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_dedup", deduplicate),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared work directory for the next stage."""
    work_dir = work_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
