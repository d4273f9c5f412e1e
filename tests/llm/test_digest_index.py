"""Tests for exact deduplication within a batch and against the stored index."""

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from tests.llm.corpus import documents
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_rows,
)
from tieout.llm import plans, plans_sql
from tieout.llm.digest_index import DigestIndex, text_digest

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "the index"), buckets=4)


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_folder):
    actual = plans.exact_duplicates(spark, str(sample_folder))
    assert_matches_sql(actual, sample_folder, plans_sql.EXACT_DUPLICATES)


def test_later_batches_deduplicate_against_index_idempotently(spark, index, tmp_path):
    first_batch = documents(spark, [(1, "Abc", None), (2, "aBC", None), (3, "É", None)])
    second_batch = documents(
        spark, [(4, "abc", None), (5, "é", None), (6, "é", None), (7, "abc ", None)]
    )
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert_rows_equal(index.add(first_batch).select(DEDUP_RESULT_COLUMNS), expected)
    expected = [(4, 2, 1, False), (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True)]
    reopened = DigestIndex(spark, index.path, buckets=99)
    assert_rows_equal(reopened.add(second_batch).select(DEDUP_RESULT_COLUMNS), expected)
    compacted = reopened.compacted(str(tmp_path / "compact"), buckets=2)
    assert_rows_equal(
        compacted.add(second_batch).select(DEDUP_RESULT_COLUMNS), expected
    )
    index_df = spark.read.parquet(compacted.path)
    assert_rows_equal(index_df.select("keep_id"), [(2,), (3,), (6,), (7,)])
    assert reopened.buckets == 4 and len(index_df.inputFiles()) <= 2


def test_index_is_sorted_and_merge_joined_without_shuffle(spark, index):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    index.add(docs)
    by_file = spark.read.parquet(index.path).groupBy("_metadata.file_name")
    digests_per_file = [
        digests for _, digests in collect_rows(by_file.agg(collect_list("digest")))
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = physical_plan(
        index.unseen(docs.select(text_digest(docs.text).alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_heavily_duplicated_text_does_not_skew_partitions(spark, index, tiny_slices):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    flagged_df = index.add(docs)
    partition_sizes = [
        size
        for _, size in collect_rows(flagged_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 12_000
    assert_rows_equal(
        flagged_df.filter("NOT kept").groupBy("keep_id").count(), [(59_997, 19_999)]
    )


def test_edge_case_rows_deduplicate_to_one_per_text(index, odd_docs):
    duplicates_df = (
        index.add(odd_docs).filter("group_size > 1").select(DEDUP_RESULT_COLUMNS)
    )
    empty_text_rows = [(0, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False)]
    assert_rows_equal(
        duplicates_df,
        empty_text_rows + [(100, 100, 2, True), (None, None, 2, True)] * 2,
    )
    assert_rows_equal(
        index.drop_duplicates(odd_docs), odd_docs.filter("text IS NOT NULL").distinct()
    )


def test_empty_input_returns_no_rows(index, no_docs):
    assert index.drop_duplicates(no_docs).collect() == []
