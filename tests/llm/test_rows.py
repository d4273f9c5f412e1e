"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
import pyarrow.compute as pc

from tests.support import assert_rows_equal, collect_rows
from tieout.llm import batches, rows


def test_attach_joins_groups_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(rows, "_BROADCAST_GROUPS", 2)
    monkeypatch.setattr(rows, "_LARGEST_GROUPS", 2)
    items_df = spark.range(100).selectExpr("nullif(bigint(sqrt(id)), 0) AS key", "id")
    counts_df = items_df.filter("key <> 4").groupBy("key").count()
    assert_rows_equal(
        rows.attach(items_df, counts_df, "key", "count"),
        items_df.join(counts_df, "key", "left"),
    )


def test_sample_per_label_is_bounded_and_independent_of_partitioning(spark):
    examples_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 20 THEN 'rare' WHEN id < 29000 THEN 'common' END AS label",
        "string(if(id % 3 = 0, 0, id)) AS text",
    )
    sample_df, label_counts = rows.sample_per_label(examples_df, 200)
    assert label_counts == {"common": 28_980, "rare": 20}
    sample_counts = dict(collect_rows(sample_df.groupBy("label").count()))
    assert 180 <= sample_counts["common"] <= 200 and sample_counts["rare"] == 14
    assert_rows_equal(
        rows.sample_per_label(examples_df.repartition(3), 200)[0], sample_df
    )


def test_word_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 40)
    cache_misses = []

    def to_uppercase(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.ascii_upper(words)

    cache = batches.WordCache(to_uppercase, slice_bytes=4)
    for letters in ("abab", "", "cdefgha", "hgab"):
        assert cache(pa.array(letters, pa.string())).to_pylist() == list(
            letters.upper()
        )
    assert (cache_misses.count("a"), cache_misses.count("h")) == (1, 2)


def test_splits_long_words_losslessly_at_character_boundaries():
    words, word_offsets = batches.split_words(
        pa.array(["ab a日本語日本語", "", "12345678 123456789"])
    )
    chunks, chunk_offsets = batches.split_long_words(words, word_offsets, 8)
    assert chunks.to_pylist() == [
        "ab",
        "a日本",
        "語日本",
        "語",
        "12345678",
        "12345678",
        "9",
    ]
    assert chunk_offsets.tolist() == [0, 4, 4, 7]
