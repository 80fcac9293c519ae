"""Tests for tokenisation and genetic-algorithm sequence packing."""

import os
import string
import struct
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm.island import Island
from tillcast.llm.packing import (
    EvolutionConfig,
    _run_epoch,
    assemble_sequences,
    pack_pieces,
)
from tillcast.llm.tokens import Encoder, tokenize_pieces

PIECE_COLUMNS = "doc_id bigint, piece int, length bigint"
EDGE_CASE_FRAGMENTS = [
    *string.printable,
    *"éÉßµªİΣ\u0301\u0338\u00a0\u2028\x00\x1c\x85",
]
EDGE_CASE_FRAGMENTS += ["'s", "'ll", "<|endoftext|>", "word"]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within ``capacity``."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoding(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    encoder = Encoder(tokenizer)
    assert encoder.by_word == encoder.by_stem == request.param.startswith("word")
    return tokenizer, encoder


@settings(deadline=None, max_examples=500)
@given(
    text=st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)
def test_encoder_fast_paths_match_tokenizer_ids(encoding, text):
    tokenizer, encoder = encoding
    texts = [text, "", text[::-1]]
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 511),
        (2, "a " * 512),
        *((n, generate_text(n, n)) for n in range(3, 60)),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows), "ids", "length")
    packed_df = pack_pieces(tokenize_pieces(docs_df, tokenizer_path(), 512), 512)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(pieces, 512) <= sum(row.length for row in pieces) // 512 + 2

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [ids[start : start + 512] for start in range(0, len(ids), 512)]
        expected += [
            (doc_id, n, 512 * n, struct.pack(f"<{len(chunk)}I", *chunk))
            for n, chunk in enumerate(chunks)
        ]
    actual = [
        (
            *row[:3],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces
    ]
    assert_rows_equal(actual, expected)


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(spark):
    # Best-fit decreasing pairs the 40-token pieces and needs 35 sequences; 40 + 30 + 30 fills exactly 30 sequences.
    pieces_df = spark.createDataFrame(
        [(n, 0, 30 if n % 3 else 40) for n in range(90)], PIECE_COLUMNS
    )
    config = EvolutionConfig(pool_size=45, generations=30)
    packed_rows = pack_pieces(pieces_df, 100, config).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(90))
    assert count_sequences(packed_rows, 100) == 30
    assert_rows_equal(pack_pieces(pieces_df.repartition(3), 100, config), packed_rows)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 49), min_size=1, max_size=60), st.integers(0, 99))
def test_offspring_are_valid_packings_and_respect_lower_bound(lengths, seed):
    lengths = np.array(sorted(lengths, reverse=True))
    island = Island(lengths, 50, np.random.default_rng(seed))
    initial_population = island.founders(3)
    evolved_population = island.evolve(initial_population, 3, 3)
    assert island.cost(evolved_population[0]) <= island.cost(initial_population[0])
    for packing in (
        *evolved_population,
        island.crossover(*initial_population[:2]),
        island.mutate(initial_population[2]),
    ):
        assert (
            np.bincount(packing, lengths).max() <= 50 and np.bincount(packing).min() > 0
        )
        assert packing.max() + 1 >= island.fewest_possible >= lengths.sum() / 50


def test_handles_edge_case_pieces(spark):
    rows = [(None, None, None), (1, 0, 10), *[(2, 0, 5)] * 6]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, PIECE_COLUMNS), "rank", "pool", "_row", "offset"
    )
    packed_df = pack_pieces(pieces_df, 10, EvolutionConfig(islands=1, epochs=2))
    assert count_sequences(packed_df.collect(), 10) == 4
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    assert (
        pack_pieces(tokenize_pieces(corpus(spark, []), tokenizer_path())).collect()
        == []
    )
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(pieces_df, 9)


def optimal_bin_count(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = [
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate([*free_space, capacity])
    ]
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in choices
        if min(choice) >= 0
    )


@settings(deadline=None, derandomize=True, max_examples=60)
@given(st.lists(st.integers(15, 60), min_size=1, max_size=9))
def test_small_pools_match_exhaustive_search_optimum(lengths):
    island = Island(np.sort(lengths)[::-1], 100, np.random.default_rng(0))
    elite = island.evolve(island.founders(4), 4, 36)[0]
    assert island.fewest_possible <= optimal_bin_count(lengths, 100) == elite.max() + 1


def test_elite_migrates_to_next_island_in_next_epoch(spark):
    lengths = [5, 4, 3, 3, 3, 2]
    one_per_bin = [0, 1, 2, 3, 4, 5]
    optimal = [0, 1, 0, 1, 1, 0]
    rows = [
        (0, island_id, False, lengths, [packing])
        for island_id, packing in enumerate([optimal, one_per_bin, one_per_bin])
    ]
    schema = "pool bigint, island int, is_migrant boolean, lengths array<int>, packings array<array<int>>"
    populations_df = spark.createDataFrame(rows, schema)
    for epoch in range(2):
        populations_df = _run_epoch(
            populations_df, epoch, 10, EvolutionConfig(generations=0), 1
        )
    assert [
        row.packings[0]
        for row in sorted(populations_df.filter("NOT is_migrant").collect())
    ] == [optimal, optimal, one_per_bin]
