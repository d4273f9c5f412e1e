"""Test SimHash fingerprints, vantage-point search and connected components against brute force."""

import random
import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows, run_sql, table
from tieout.llm import plans
from tieout.llm.components import EDGE_SCHEMA, find_component_roots
from tieout.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tieout.llm.vantage import near_pairs, overlapping_shards, spanning_edges

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if left > right and ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def propagate_min_labels(labels: dict, edges) -> dict:
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.fixture(scope="module")
def prints() -> list[int]:
    """Return random fingerprints plus a dense cluster, a long chain and boundary values."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(500)] + [
        0,
        1,
        2**63,
        2**63 - 1,
        2**64 - 1,
    ]
    fingerprints += [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for value in fingerprints[:200]
    ]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(11) for _ in range(400)]
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


@pytest.mark.parametrize("distance, shard_size", [(1, 10_000), (2, 300), (3, 700)])
def test_near_pairs_match_brute_force(spark, prints, distance, shard_size):
    df = table(spark, [(value,) for value in prints], "fingerprint long")
    assert_rows_equal(
        near_pairs(df, distance, shard_size),
        find_near_duplicate_pairs(prints, distance),
    )


def test_shard_sizes_are_bounded_with_clustered_fingerprints(spark, prints):
    df = table(spark, [(value,) for value in prints], "fingerprint long")
    shard_sizes = [
        size
        for _, size in collect_rows(
            overlapping_shards(df, 2, 300).groupBy("shard").count()
        )
    ]
    assert max(shard_sizes) <= 300 and sum(shard_sizes) < 4 * len(prints)


def test_edges_from_multiple_shards_yield_connected_components(
    spark, prints, tiny_slices
):
    df = table(spark, [(value,) for value in prints], "fingerprint long")
    roots = propagate_min_labels(
        {value: value for value in prints}, find_near_duplicate_pairs(prints, 2)
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(find_component_roots(spanning_edges(df, 2, 700)), expected)


def test_path_and_star_graphs_each_form_one_component(spark, tiny_slices):
    path = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(leaf, 1001) for leaf in range(1002, 1500)] + [(1499, 1000)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
    assert_rows_equal(find_component_roots(table(spark, edges, EDGE_SCHEMA)), expected)


def test_sample_document_groups_match_brute_force(spark, sample_folder):
    rows = collect_rows(
        run_sql(sample_folder, "SELECT doc_id, text FROM documents ORDER BY 1 DESC")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    min_doc_ids = {value: doc_id for doc_id, value in fingerprints.items()}
    component_ids = propagate_min_labels(
        min_doc_ids, find_near_duplicate_pairs(min_doc_ids, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert len(set(component_ids.values())) < len(fingerprints)
    assert_rows_equal(plans.simhash_groups(spark, str(sample_folder)), expected)


def test_edge_case_rows_are_fingerprinted_and_deduplicated(odd_docs):
    groups_df = near_duplicate_groups(odd_docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    duplicate_roots = {reference_simhash(""): 0, reference_simhash("two words"): 4}
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in collect_rows(groups_df)
        ],
        [
            (doc_id, value, duplicate_roots.get(value, doc_id))
            for doc_id, value in fingerprints
        ],
    )
    drop_condition = (
        "(doc_id IN (1, 2, 5)) IS TRUE OR (doc_id IS NULL AND text IS NULL)"
    )
    assert_rows_equal(
        drop_near_duplicates(odd_docs),
        odd_docs.distinct().filter(f"NOT ({drop_condition})"),
    )


def test_drops_near_duplicate_and_keeps_distinct_text(spark):
    rng = random.Random(3)
    text = generate_text(rng, "en", 5000)
    distinct_text = generate_text(rng, "en", 5000)
    docs_df = documents(
        spark, [(7, text + " more", "en"), (3, text, "en"), (9, distinct_text, "en")]
    )
    assert_rows_equal(drop_near_duplicates(docs_df).select("doc_id"), [(3,), (9,)])


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
