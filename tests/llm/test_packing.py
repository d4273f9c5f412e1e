"""Test token pieces against the tokenizer and bin packing against brute force."""

import random
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, run_sql, table
from tieout.llm import plans
from tieout.llm.bins import best_fit_decreasing, extract_dominant_sets
from tieout.llm.packing import (
    BYTE_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tieout.llm.vocabulary import get_tokenizer_path


def reference_token_pieces(
    rows, capacity: int, tokenizer_name: str = BYTE_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def assert_gapless(packed_df, capacity: int) -> int:
    next_offsets = defaultdict(int)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


@cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    if not sizes:
        return 0
    bin_counts = [1 + fewest_bins(sizes[1:], capacity, capacity - sizes[0])]
    for i, size in enumerate(sizes):
        if size <= room:
            bin_counts.append(
                fewest_bins(sizes[:i] + sizes[i + 1 :], capacity, room - size)
            )
    return min(bin_counts)


def test_extracting_dominant_sets_preserves_optimal_bin_count():
    rng, set_size_counts = random.Random(0), Counter()
    for _ in range(600):
        sizes = sorted(
            rng.randint(rng.choice([1, 6, 9]), 22) for _ in range(rng.randint(1, 9))
        )
        histogram = np.bincount(sizes, minlength=31)
        dominant_sets = extract_dominant_sets(histogram)
        remaining_sizes = tuple(np.repeat(np.arange(31), histogram).tolist())
        bin_count = sum(bins.copies for bins in dominant_sets) + fewest_bins(
            remaining_sizes, 30
        )
        assert bin_count == fewest_bins(tuple(sizes), 30)
        set_size_counts.update(
            sum(count for _, count in bins.contents) for bins in dominant_sets
        )
    assert set_size_counts.keys() == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        sizes, free_space = rng.choices(rng.sample(range(1, 51), 6), k=120), []
        for size in sorted(sizes, reverse=True):
            free_space.append(50)
            free_space[
                free_space.index(min(space for space in free_space if space >= size))
            ] -= size
        actual = Counter()
        for contents, copies in best_fit_decreasing(np.bincount(sizes, minlength=51)):
            actual[50 - sum(size * count for size, count in contents)] += copies
        assert actual == Counter(space for space in free_space if space < 50)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_piece_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    fragments = [*"  \n\t\xa0 \x85\x1faé1.'s<📎", "<|endoftext|>", "the"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12)), None) for doc_id in range(2000)
    ]
    actual_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_path=get_tokenizer_path(name), capacity=7
    )
    assert_rows_equal(actual_df, reference_token_pieces(rows, 7, name))


def test_sample_document_packing_is_near_optimal(spark, data_dir):
    folder = data_dir / "sf0.001"
    expected = reference_token_pieces(
        collect_rows(run_sql(folder, "SELECT doc_id, text FROM documents")), 2048
    )
    packed_df = plans.packed_pieces(spark, str(folder))
    checksummed_pieces = [(*metadata, crc32(ids)) for *metadata, ids in expected]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), checksummed_pieces)
    assert (
        assert_gapless(packed_df, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )


def test_edge_case_documents_round_trip_through_sequences(odd_docs):
    packed_df = pack_pieces(
        add_conflicting_columns(tokenize_into_pieces(odd_docs, capacity=64)), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(packed_df, 64) == len(sequences)
    actual = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert_rows_equal(actual, reference_token_pieces(make_edge_case_rows(), 64))


def test_packs_skewed_piece_lengths_without_gaps(spark, tiny_slices):
    length_expr = "if(id < 6000, 3, id % 40 + 1) AS length"
    pieces_df = spark.range(9000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    assert (
        assert_gapless(pack_pieces(pieces_df, 40), 40)
        <= 1.02 * (6000 * 3 + 3000 * 20.5) / 40
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert (
        assemble_sequences(pack_pieces(tokenize_into_pieces(no_docs))).collect() == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            table(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8
        )
