"""Streaming jobs that compare incoming rows with a static baseline table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.columns import columns, all_not_null
from tieout.operators.change_log import is_delete, nullify_deleted_values
from tieout.operators.diff import differing_cells, list_differences, report_columns
from tieout.operators.exports import with_nulls
from tieout.operators.joins import balanced_join, lookup, anti_join
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    align_column_types,
    pack_values,
    pair_rows,
)
from tieout.session import is_file_scan
from tieout.sources.csv_blocks import FILE, parse_lines
from tieout.sources.csv_files import DamagedCsv
from tieout.sources.filesystem import join_path
from tieout.sources.scratch import short_lived_scratch, stage
from tieout.sources.store import Step, VersionedStore
from tieout.sources.tables import small_table
from tieout.streaming.job import MicroBatch, StreamJob
from tieout.validation import check_columns

_MICROS_PER_HOUR = 3_600_000_000


class _BaselineJob(StreamJob):
    """Base job that snapshots the baseline, bucketed by key, on first start and then reuses it."""

    def __init__(
        self, old: DataFrame, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        check_columns(keys, values, old.columns)
        logs = {"baseline": list(keys), "report": (), "keys": (), "damaged": ()}
        super().__init__(old.sparkSession, path, keys, values, logs)
        self.old = old.select(*columns([*keys, *values]))

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        if self.store.last_version() is None:
            with short_lived_scratch(self.store.spark), self.store.commit(0) as step:
                step.write(
                    "baseline",
                    self.old if is_file_scan(self.old) else stage(self.old, "old"),
                )
        return super().start(stream, **trigger)


class StreamingExportReport(_BaselineJob):
    """Report cell-level differences between a baseline text export and incoming CSV files.

    The stream comes from :func:`tieout.sources.csv_files.stream_csv`, and its files must have the
    key and value columns, which are read as strings. Each micro-batch appends its differences and
    quarantines malformed files in full. Unmatched baseline rows are only known once all files
    have arrived, so :meth:`finish` adds them.
    """

    def __init__(
        self, old: DataFrame, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        super().__init__(with_nulls(old), path, keys, values)

    def result(self) -> DataFrame:
        """Return the report, with unmatched baseline rows if nothing arrived since :meth:`finish`."""
        report_df = self.store.read("report")
        if self._closings.last_version() == self.store.last_version():
            return report_df.union(self._closings.read("report"))
        return report_df

    def damaged_files(self) -> DataFrame:
        """Return the ``path``, ``problem`` and ``detail`` of each quarantined file."""
        if self._has("damaged"):
            return self.store.read("damaged")
        return small_table(
            self.store.spark, [], "path string, problem string, detail string"
        )

    def finish(self, *, despite_damage: bool = False) -> DataFrame:
        """Mark the delivery as complete and return the full report. This is idempotent.

        Raises :class:`DamagedCsv` if any file was quarantined, as its rows would be reported as
        missing. Set ``despite_damage`` to skip this check once those files have been redelivered.
        """
        if self._has("damaged") and not despite_damage:
            path, problem, _ = self.damaged_files().first()
            raise DamagedCsv(problem, f"{path} was set aside: {problem}")
        baseline_df = self.store.read("baseline")
        seen_keys_df = self.store.read("keys")
        if (version := self.store.last_version()) != self._closings.last_version():
            unmatched_df = anti_join(baseline_df, seen_keys_df, self.keys)
            pairs_df = pack_values(unmatched_df, self.keys, self.values, OLD_ROW)
            pairs_df = pairs_df.withColumn(
                NEW_ROW, lit(None).cast(pairs_df.schema[OLD_ROW].dataType)
            )
            with self._closings.commit(version) as step:
                step.write(
                    "report",
                    list_differences(pairs_df, self.keys, self.values, "type_first"),
                )
        return self.result()

    @property
    def _closings(self) -> VersionedStore:
        return VersionedStore(self.store.spark, join_path(self.store.path, "unpaired"))

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        parsed = parse_lines(rows, self.old.columns)
        if not parsed.has_damage:
            return parsed.records.drop(FILE)
        malformed_files_df = stage(parsed.files.dropna(subset="problem"), "files")
        step.write("damaged", malformed_files_df.drop(FILE))
        return stage(
            anti_join(parsed.records, malformed_files_df, [FILE]).drop(FILE), "batch"
        )

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        baseline_df = batch.narrow(self.store, "baseline")
        diff_filter = differing_cells(self.values)
        diff_df = pair_rows(
            baseline_df, batch.rows, self.keys, self.values, "right", sift=diff_filter
        )
        step.write_all(
            report=diff_df.select(*report_columns(self.keys, "type_first")),
            keys=batch.rows.select(*columns(self.keys)).filter(all_not_null(self.keys)),
        )


class ChangeReport(_BaselineJob):
    """Report cell-level differences between each change log event and the baseline."""

    def result(self) -> DataFrame:
        return self.store.read("report")

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        changes_df = rows.select("change_id", "op", *columns(self.old.columns))
        return self._unseen(
            nullify_deleted_values(changes_df, self.values), col("change_id"), step
        )

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        baseline_df, changes_df = align_column_types(
            batch.narrow(self.store, "baseline"), batch.rows, self.keys
        )
        id_cols = ["change_id", *self.keys]
        diff_df = balanced_join(
            pack_values(changes_df, id_cols, self.values, NEW_ROW),
            pack_values(baseline_df, self.keys, self.values, OLD_ROW),
            self.keys,
            "left",
            sift=differing_cells(self.values),
        )
        step.write("report", diff_df.select(*report_columns(id_cols)))


class HourlyDifferences(_BaselineJob):
    """Classify change log events against the baseline and count them per UTC ``changed_at`` hour.

    An upsert is *new* if its key is not in the baseline, and *altered* if the key exists but no
    baseline row for it has the same values. A delete of an existing key is *missed*. An event is
    *late* if ``logged_at`` is more than ``late_after`` after ``changed_at``.
    """

    late_after = timedelta(hours=1)

    def result(self) -> DataFrame:
        return self.store.read("hours")

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        return self._unseen(rows, col("change_id"), step)

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        baseline_df, changes_df = align_column_types(
            batch.narrow(self.store, "baseline"), batch.rows, self.old.columns
        )
        baseline_df = pack_values(baseline_df, self.keys, self.values, "_row")
        changes_df = pack_values(
            changes_df,
            [*self.keys, "op", "changed_at", "logged_at"],
            self.values,
            "_row",
        )
        for flag_col, join_keys in (
            ("_has_key", self.keys),
            ("_has_row", [*self.keys, "_row"]),
        ):
            lookup_df = baseline_df.select(
                *columns(join_keys), lit(True).alias(flag_col)
            ).distinct()
            changes_df = lookup(changes_df, lookup_df, join_keys)

        is_delete_op = is_delete(col("op"))
        key_exists = col("_has_key").isNotNull()
        event_micros = unix_micros("changed_at")
        delay_micros = unix_micros("logged_at") - event_micros
        metrics = {
            "changes": lit(True),
            "new_changes": ~is_delete_op & ~key_exists,
            "missed_changes": is_delete_op & key_exists,
            "altered_changes": ~is_delete_op & key_exists & col("_has_row").isNull(),
            "late_changes": delay_micros > self.late_after // timedelta(microseconds=1),
        }
        hour_start = timestamp_micros(
            event_micros - pmod(event_micros, _MICROS_PER_HOUR)
        )
        indicator_cols = [
            condition.cast("bigint").alias(name) for name, condition in metrics.items()
        ]
        counts_df = changes_df.select(hour_start.alias("hour_start"), *indicator_cols)
        if self._has("hours"):
            counts_df = counts_df.union(self.result())
        step.write(
            "hours",
            counts_df.groupBy("hour_start").agg(
                *[F.sum(metric).alias(metric) for metric in metrics]
            ),
        )
