"""Test streaming jobs with out-of-order micro-batches and mid-batch failures."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    settings,
    stopping_at,
    table,
)
from tieout.plans import streams_sql
from tieout.plans.dataset import (
    CHANGE_SCHEMA,
    MULTI_SOURCE_SCHEMA,
    MULTI_SOURCE_VALUES,
    KEY,
    RECENCY,
    VALUES,
)
from tieout.sources import store as store_module
from tieout.sources.csv_files import DamagedCsv, stream_csv
from tieout.sources.tables import read_table, stream_table
from tieout.streaming import job as stream_job
from tieout.streaming.against_baseline import (
    StreamingExportReport,
    ChangeReport,
    HourlyDifferences,
)
from tieout.streaming.audit_trail import AuditTrail
from tieout.streaming.live_copy import SnapshotUpsertJob
from tieout.streaming.source_match import SourceMatch


def run_stream_with_restarts(
    job, source_path: Path, input_dir: Path, open_stream, write=pq.write_table
):
    """Stream a table in three shuffled batches, restarting during the second and after the third."""
    rows = pq.read_table(source_path)
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    input_dir.mkdir()

    def ingest_batch(batch_index: int):
        write(
            rows.take(shuffled_indices[batch_index::3]),
            input_dir / f"part-{batch_index}",
        )
        return job.catch_up(open_stream())

    assert not ingest_batch(0).isEmpty()
    with stopping_at(), pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_batch(1)

    original_on_batch = job._on_batch

    def fail_before_checkpoint_commit(batch_df, batch_id):
        original_on_batch(batch_df, batch_id)
        if batch_id == 2:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "_on_batch", fail_before_checkpoint_commit)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            ingest_batch(2)
    return job.catch_up(open_stream())


@pytest.fixture(autouse=True)
def tables_count_as_large(monkeypatch):
    monkeypatch.setattr(stream_job, "NARROW_ABOVE_BYTES_PER_ROW", 0)


@pytest.fixture
def feed_changes(spark, awkward_folder, tmp_path):
    def run_job(job):
        return run_stream_with_restarts(
            job,
            awkward_folder / "change_feed.parquet",
            tmp_path / "inbox.parquet",
            lambda: stream_table(spark, str(tmp_path), "inbox", CHANGE_SCHEMA),
        )

    return run_job


@pytest.fixture
def old(spark, awkward_folder):
    return read_table(spark, str(awkward_folder), "snapshot_old")


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def test_change_report(old, store, feed_changes, awkward_folder):
    report_df = feed_changes(ChangeReport(old, store, KEY, VALUES))
    assert_matches_sql(report_df, awkward_folder, streams_sql.STREAM_BASELINE_DIFF)


def test_hourly_counts_for_batches_too_large_to_broadcast(
    old, store, feed_changes, awkward_folder, monkeypatch
):
    monkeypatch.setattr(stream_job, "MAX_BROADCAST_KEYS", 30)
    counts_df = feed_changes(HourlyDifferences(old, store, KEY, VALUES))
    assert_matches_sql(counts_df, awkward_folder, streams_sql.STREAM_HOURLY_DIFFERENCES)


def test_snapshot_upsert_with_compaction(
    spark, old, store, feed_changes, awkward_folder
):
    job = SnapshotUpsertJob(spark, store, KEY, VALUES, compact_after=2)
    job.load(old, RECENCY)
    feed_changes(job)
    job.load(old, RECENCY)
    assert_matches_sql(job.result(), awkward_folder, streams_sql.STREAM_SNAPSHOT_UPSERT)
    assert job.store.last_version("base") == 2

    has_null_key = " OR ".join(f"{name} IS NULL" for name in KEY)
    null_key_changes_df = read_table(spark, str(awkward_folder), "change_feed").filter(
        has_null_key
    )
    assert_rows_equal(
        job.quarantined_changes().select(*null_key_changes_df.columns),
        null_key_changes_df,
    )
    assert job.quarantined_rows().count() == old.filter(has_null_key).count()


def test_merges_small_updates_without_shuffling_large_base(spark, store, tmp_path):
    schema = "change_id bigint, changed_at timestamp, op string, id bigint, v bigint"
    changed_at = datetime(2025, 3, 1, 12)
    changes_df = table(
        spark,
        [(1, changed_at, "delete", 1, None), (2, changed_at, "upsert", 2, -1)],
        schema,
    )
    changes_df.coalesce(1).write.parquet(str(tmp_path / "inbox.parquet"))
    job = SnapshotUpsertJob(spark, store, ["id"], ["v"])
    job.load(spark.range(20_000).selectExpr("id", "id AS v"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        snapshot_df = job.catch_up(stream_table(spark, str(tmp_path), "inbox", schema))
        assert "LeftAnti, BuildRight" in physical_plan(snapshot_df)
    assert snapshot_df.count() == 19_999
    assert_rows_equal(snapshot_df.filter("id < 3"), [(0, 0, None), (2, -1, 2)])


@pytest.mark.usefixtures("any_slicing")
def test_audit_trail_is_corrected_by_late_changes(
    spark, store, feed_changes, awkward_folder
):
    job = AuditTrail(spark, store, KEY, VALUES)
    assert_matches_sql(
        feed_changes(job), awkward_folder, streams_sql.STREAM_CELL_CHANGES
    )
    assert not job.store.read("corrections").isEmpty()


def test_source_match_retracts_unmatched_rows_once_matched(
    spark, store, awkward_folder, tmp_path
):
    job = SourceMatch(spark, store, KEY, MULTI_SOURCE_VALUES, ("ledger", "billing"))
    outcomes_df = run_stream_with_restarts(
        job,
        awkward_folder / "source_copies.parquet",
        tmp_path / "inbox.parquet",
        lambda: stream_table(spark, str(tmp_path), "inbox", MULTI_SOURCE_SCHEMA),
    )
    assert_matches_sql(outcomes_df, awkward_folder, streams_sql.STREAM_SOURCE_MATCH)
    assert not job.store.read("withdrawn").isEmpty()


def test_finish_completes_export_report_after_all_files_arrive(
    spark, store, awkward_folder, tmp_path
):
    source_path = awkward_folder / "export_new.parquet"
    input_dir = tmp_path / "inbox"
    baseline_df = read_table(spark, str(awkward_folder), "export_old")
    job = StreamingExportReport(baseline_df, store, KEY, VALUES)
    partial_df = run_stream_with_restarts(
        job,
        source_path,
        input_dir,
        lambda: stream_csv(spark, str(input_dir)),
        pyarrow.csv.write_csv,
    )
    assert partial_df.count() < job.finish().count()
    assert_matches_sql(job.finish(), awkward_folder, streams_sql.STREAM_CSV_CELL_REPORT)


def test_stream_without_files_returns_empty_result(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    baseline_df = table(spark, [("1", "x")], "id string, v string")
    job = StreamingExportReport(baseline_df, store, ["id"], ["v"])
    assert job.catch_up(stream_csv(spark, str(tmp_path / "inbox"))).isEmpty()
    assert_rows_equal(job.finish(), [("Missed", "1", "v", "x", None)])


def test_resume_fails_when_checkpoint_is_missing(spark, store, awkward_folder):
    job = AuditTrail(spark, store, KEY, VALUES)
    with job.store.commit(1):
        pass
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.catch_up(
            stream_table(spark, str(awkward_folder), "change_feed", CHANGE_SCHEMA)
        )


def test_running_job_processes_files_as_they_arrive(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    baseline_df = table(spark, [("1", "x"), ("2", "x")], "id string, v string")
    job = StreamingExportReport(baseline_df, store, ["id"], ["v"])
    original_conf = spark.conf.getAll
    query = job.start(stream_csv(spark, str(tmp_path / "inbox")))
    try:
        for file_number in (1, 2):
            (tmp_path / "upload").write_text(f"id,v\n{file_number},y\n")
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{file_number}.csv")
            query.processAllAvailable()
            assert job.result().count() == file_number
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_csv_stream_parses_like_batch_and_quarantines_malformed_files(
    spark, store, tmp_path
):
    # Synthetic files; the last is deliberately invalid UTF-8.
    files = [b'id,v\r\n1,"a\r\nb"\r\n', b'v,id\n5" nail,2\n', b"id,v\n4,x\n3,caf\xe8\n"]
    (tmp_path / "inbox").mkdir()
    for file_number, content in enumerate(files):
        (tmp_path / "inbox" / f"{file_number}.csv").write_bytes(content)
    baseline_df = table(
        spark, [("1", "a\r\nb"), ("2", '5" nail'), ("3", "café")], "id string, v string"
    )
    job = StreamingExportReport(baseline_df, store, ["id"], ["v"])
    assert job.catch_up(stream_csv(spark, str(tmp_path / "inbox"))).isEmpty()
    assert_rows_equal(job.damaged_files().select("problem"), [("undecodable",)])
    with pytest.raises(DamagedCsv, match="2.csv"):
        job.finish()
    assert_rows_equal(
        job.finish(despite_damage=True), [("Missed", "3", "v", "café", None)]
    )


def test_batch_reads_only_baseline_buckets_for_its_keys(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 20_000)
    schema = "change_id bigint, op string, id int, v bigint"
    changes_df = table(spark, [(1, "upsert", 7, 0), (2, "delete", 9, None)], schema)
    changes_df.coalesce(1).write.parquet(str(tmp_path / "inbox.parquet"))
    job = ChangeReport(
        spark.range(30_000).selectExpr("id", "id AS v"), store, ["id"], ["v"]
    )
    scanned_files = []
    original_read = store_module.VersionedStore.read

    def read_spy(self, name, hashes=None):
        df = original_read(self, name, hashes)
        scanned_files.extend(df.inputFiles() if name == "baseline" else [])
        return df

    monkeypatch.setattr(store_module.VersionedStore, "read", read_spy)
    report_df = job.catch_up(stream_table(spark, str(tmp_path), "inbox", schema))
    assert_rows_equal(
        report_df, [(1, 7, "v", "7", "0", "Changed"), (2, 9, "v", "9", None, "Missed")]
    )
    assert len(scanned_files) <= 2 < 8 <= len(job.store.read("baseline").inputFiles())
