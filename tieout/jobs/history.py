"""A persisted SCD Type 2 history table, updated incrementally from daily snapshots."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from tieout.functions.columns import any_of, columns
from tieout.operators.diff import diff
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    max_struct_per_key,
    unpack_struct,
)
from tieout.operators.timeline import (
    Snapshots,
    as_of,
    date_literal,
    merge_late_snapshots,
    versions,
)
from tieout.sources.scratch import short_lived_scratch, stage
from tieout.sources.store import Step, VersionedStore


class HistoryTable:
    """A table at ``path`` storing the :func:`tieout.operators.timeline.versions` of snapshots.

    Appending a snapshot processes only that snapshot plus one row per key, regardless of history
    size. Only a late-arriving snapshot triggers a full rewrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        self._store = VersionedStore(spark, path, logs={"superseded": ()})
        self._keys, self._values = keys, values

    def dates(self) -> list[date]:
        """Return the loaded snapshot dates in ascending order."""
        return [date.fromisoformat(day) for day in self._store.notes().get("dates", [])]

    def last_date(self) -> date | None:
        """Return the latest loaded snapshot date, or None if nothing has been loaded."""
        return max(self.dates(), default=None)

    def update(self, df: DataFrame) -> None:
        """Merge the snapshots for dates not yet loaded. The result matches a full rebuild."""
        snapshots = Snapshots(df, self._keys, self._values)
        loaded = self.dates()
        if not loaded:
            self._rewrite(versions(snapshots), snapshots.dates)
            return
        if late_dates := [
            day for day in snapshots.dates if day < loaded[-1] and day not in loaded
        ]:
            late_snapshots = replace(snapshots, rows=snapshots.on(late_dates))
            self._rewrite(
                merge_late_snapshots(self.versions(), loaded, late_snapshots),
                late_dates,
            )
        for day in snapshots.dates:
            if day > loaded[-1]:
                with self._store.commit() as txn:
                    _write(txn, self._with_night(snapshots.on([day]), day), [day])

    def versions(self) -> DataFrame:
        """Return the full version history."""
        return self._store.read("superseded").unionByName(self._store.read("latest"))

    def compare(self, old_date: date, new_date: date) -> DataFrame:
        """Diff two dates by cell, filtering out versions valid on both before the join."""
        earlier, later = map(date_literal, sorted([old_date, new_date]))
        candidates = self.versions().filter(
            (col("valid_from") > earlier) | (col("valid_to") <= later)
        )
        old = as_of(candidates, old_date)
        new = as_of(candidates, new_date)
        return diff(old, new, self._keys, self._values, hot_keys=NO_HOT_KEYS)

    def _with_night(self, snapshot: DataFrame, day: date) -> DataFrame:
        fields = ["version", "valid_from", "valid_to", *self._values]
        sides = {
            OLD_ROW: (self._store.read("latest"), fields),
            NEW_ROW: (snapshot, self._values),
        }
        pairs = max_struct_per_key(self._keys, sides)
        previous = col(OLD_ROW)
        in_snapshot = col(NEW_ROW).isNotNull()
        differs = any_of(cell.differs for cell in cells_of(pairs, self._values))
        stays_open = (
            previous.isNotNull()
            & previous["valid_to"].isNull()
            & in_snapshot
            & ~differs
        )
        opens_version = in_snapshot & ~stays_open

        valid_to = coalesce(previous["valid_to"], when(~stays_open, date_literal(day)))
        updated = previous.withField("valid_to", valid_to).withField(
            "_is_latest", ~opens_version
        )
        inserted = struct(
            (coalesce(previous["version"], lit(0)) + 1).alias("version"),
            date_literal(day).alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
            *unpack_struct(NEW_ROW, self._values),
            lit(True).alias("_is_latest"),
        )
        return (
            pairs.withColumn(
                "_version", explode(array(updated, when(opens_version, inserted)))
            )
            .filter(col("_version").isNotNull())
            .select(*columns(self._keys), "_version.*")
        )

    def _rewrite(self, history: DataFrame, new_dates: Sequence[date]) -> None:
        max_version = F.max("version").over(Window.partitionBy(*columns(self._keys)))
        with self._store.commit() as txn:
            txn.clear("superseded")
            _write(
                txn,
                history.withColumn("_is_latest", col("version") == max_version),
                new_dates,
            )


def _write(txn: Step, df: DataFrame, new_dates: Sequence[date]) -> None:
    txn.notes["dates"] = sorted(
        [*txn.notes.get("dates", []), *map(date.isoformat, new_dates)]
    )
    with short_lived_scratch(df.sparkSession):
        df = stage(df, "versions")
        txn.write_all(
            latest=df.filter("_is_latest").drop("_is_latest"),
            superseded=df.filter("NOT _is_latest").drop("_is_latest"),
        )
