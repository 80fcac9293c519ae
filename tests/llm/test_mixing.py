"""Tests for source mixing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, with_conflicting_columns
from tests.llm.test_sharding import reference_draw
from tests.plans import NO_BROADCASTS, session_settings
from tillcast.functions.literals import array_literal
from tillcast.llm.mixing import (
    apply_mix,
    cycled_weights,
    named_weights,
    pivotal_round,
    plan_mix,
    compute_source_targets,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("tiny", 10, 5.0),
        ("small", 90, 2.0),
        ("large", 900, 3.0),
        ("unwanted", 0, 0.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    ).coalesce(1)
    targets_df = compute_source_targets(sources_df, 1.0, 3).select("source", "target")
    assert_rows_equal(
        targets_df,
        [("tiny", 30.0), ("small", 270.0), ("large", 700.0), ("unwanted", 0.0)],
    )
    assert (
        compute_source_targets(sources_df, 9.0, 3).agg(F.sum("target")).first()[0]
        == 3000
    )


def test_deep_tree_meets_source_targets_regardless_of_partitioning(spark):
    rows = [
        (
            n,
            "word " * (1 + n * 7 % 40),
            None,
            ("hot", "é", None, "Z", "hot", "a")[n % 6],
        )
        for n in range(900)
    ]
    docs_df = corpus(spark, rows)
    plan_rows = plan_mix(docs_df, cycled_weights([5, 2, 1]), fan_in=6).collect()
    total_size = sum(row.size for row in plan_rows)
    for source, weight in {"Z": 5, "a": 2, "hot": 1, "é": 5, None: 2}.items():
        source_rows = [row for row in plan_rows if row.source == source]
        epochs = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].target == pytest.approx(total_size * weight / 15)
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
        assert {row.copies for row in source_rows} == {int(epochs), int(epochs) + 1}
    with session_settings(spark, NO_BROADCASTS):
        assert_rows_equal(
            plan_mix(docs_df.repartition(7), cycled_weights([5, 2, 1]), fan_in=6),
            plan_rows,
        )


def test_samples_short_and_long_documents_at_same_rate(spark):
    size = F.when(F.col("id") % 2 == 0, 3).otherwise(200).cast("long")
    fractions_df = spark.range(20_000).withColumns(
        {
            "doc_id": F.col("id"),
            "source": F.lit("s"),
            "size": size,
            "fraction": F.lit(0.3),
            "documents": F.lit(20_000),
        }
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in pivotal_round(fractions_df, 1, 200).collect()
    )
    assert sample_counts[0] == pytest.approx(3000, abs=180)
    assert 3 * sample_counts[0] + 200 * sample_counts[1] == pytest.approx(
        0.3 * 2_030_000, abs=100
    )


def reference_pivotal_tree(
    sizes: dict[int, int], fraction: float, seed: int, fan_in: int
) -> set[int]:
    num_nodes, selected = -(-len(sizes) // fan_in), set()
    masses = {doc: size * fraction for doc, size in sizes.items()}
    node_by_doc = {doc: int(reference_draw(seed, doc) * num_nodes) for doc in sizes}
    while True:
        pivots = {}
        for doc in sorted(node_by_doc, key=lambda doc: (sizes[doc], doc), reverse=True):
            if (pivot := pivots.setdefault(node_by_doc[doc], doc)) != doc:
                mass = masses[pivot] + masses[doc]
                max_mass = min(sizes[pivot], mass)
                min_mass = max(mass - sizes[doc], 0)
                pivot_gains = (
                    reference_draw(seed, doc, num_nodes) * (max_mass - min_mass)
                    < masses[pivot] - min_mass
                )
                next_pivot, other = (pivot, doc) if pivot_gains else (doc, pivot)
                if sizes[next_pivot] <= mass:
                    selected = selected | {next_pivot}
                    mass = mass - sizes[next_pivot]
                    next_pivot = other
                pivots[node_by_doc[doc]], masses[next_pivot] = next_pivot, mass
        node_by_doc = {doc: node // fan_in for node, doc in pivots.items()}
        if num_nodes == 1:
            return selected | {
                doc for doc in node_by_doc if 2 * masses[doc] >= sizes[doc]
            }
        num_nodes = -(-num_nodes // fan_in)


def test_pivotal_round_matches_reference_implementation(spark):
    sizes = {doc: 1 + doc * 7 % 40 for doc in range(150)}
    rows = [(doc, "s", size, 0.375, len(sizes)) for doc, size in sizes.items()]
    df = spark.createDataFrame(
        rows,
        "doc_id bigint, source string, size bigint, fraction double, documents int",
    )
    assert {
        row.doc_id for row in pivotal_round(df, 5, 6).collect()
    } == reference_pivotal_tree(sizes, 0.375, 5, 6)


def _mix_of_equal_sources(spark, sizes, sources, budget):
    docs_df = spark.range(0, sources * len(sizes), 1, 2).select(
        F.col("id").alias("doc_id"),
        F.floor(F.col("id") / len(sizes)).cast("string").alias("source"),
    )
    size = array_literal(sizes, "array<bigint>")[
        (F.col("doc_id") % len(sizes)).cast("int")
    ]
    return plan_mix(docs_df, cycled_weights([1]), budget, size=size).toPandas()


def test_skewed_sizes_meet_target_and_preserve_inclusion_probability(spark):
    plan_pdf = _mix_of_equal_sources(
        spark, [250, 150, *[5] * 120], sources=600, budget=0.45
    )
    assert (plan_pdf.groupby("source").taken.sum() - 450).abs().max() <= 2.5
    assert plan_pdf.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.45] * 3, abs=0.06
    )


@pytest.mark.parametrize(
    "budget, copies, taken",
    [(0.2, 0, 200), (0.9, 1, 900), (1.45, 1, 1400), (1.55, 2, 1600)],
)
def test_rounds_dominant_document_copies_to_minimise_target_error(
    spark, budget, copies, taken
):
    plan_pdf = _mix_of_equal_sources(
        spark, [600, *[10] * 40], sources=20, budget=budget
    )
    assert set(plan_pdf[plan_pdf["size"] == 600].copies) == {copies}
    assert set(plan_pdf.groupby("source").taken.sum()) == {taken}


def test_handles_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "size", "copies", "_copies", "weight"
    )
    plan_df = plan_mix(docs_df, named_weights({None: 1, "web": 1}), budget=9)
    docs_by_copies = defaultdict(set)
    for row in plan_df.collect():
        docs_by_copies[row.copies].add((row.doc_id, row.size))
    assert docs_by_copies[0] == {(9001, 0), (9002, 0), (9003, 0), (-9008, 5), (None, 0)}
    assert docs_by_copies[3] == {
        (9004, 3),
        (9005, 120_000),
        (9006, 80),
        (9007, 40),
        (None, 30),
    }
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(
        row.doc_id for row in mixed_df.where("copies = 'mine'").collect()
    )
    assert row_counts == {9004: 3, 9005: 3, 9006: 6, 9007: 3, None: 3}


def test_empty_corpus_returns_empty_plan(spark):
    assert plan_mix(corpus(spark, []), cycled_weights([1])).collect() == []
