"""Publish daily snapshots within a change threshold of the last accepted one; reject the rest."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date

from tieout.functions.columns import columns, all_not_null
from tieout.operators.diff import list_differences
from tieout.operators.pairing import NEW_ROW, OLD_ROW, pair_latest_rows, unpack_struct
from tieout.operators.timeline import DATE, Snapshots, date_literal
from tieout.sources.scratch import make_scratch_folder, short_lived_scratch, stage
from tieout.sources.store import VersionedStore
from tieout.sources.tables import small_table, write_table
from tieout.validation import check_columns

_log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("new_keys", "missed_keys", "changed_keys", "equal_keys")


class QualityGatedTable:
    """A table at ``path`` that accepts a snapshot only if at most ``allowed_share`` of keys differ.

    The first snapshot is always accepted. Each decision is committed atomically with its output,
    so :meth:`update` is safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        allowed_share: float,
    ):
        check_columns(keys, values)
        if not 0 <= allowed_share <= 1:
            raise ValueError(f"allowed_share must be from 0 to 1, not {allowed_share}")
        self.store = VersionedStore(
            spark, path, logs={"quarantine": (), "held_back": ()}
        )
        self._keys = keys
        self._values = values
        self._allowed = Fraction(str(allowed_share))

    def published(self) -> DataFrame:
        """Return the latest accepted snapshot, with one row per non-null key."""
        return self.store.read("published")

    def held_back(self) -> DataFrame:
        """Return each rejected snapshot's cell-level diff from the data published at the time."""
        return self.store.read("held_back")

    def quarantine(self) -> DataFrame:
        """Return the rows with a null key column from all snapshots."""
        return self.store.read("quarantine")

    def decisions(self) -> DataFrame:
        """Return each snapshot's ``baseline_date``, key counts by change type and ``accepted``."""
        count_ddl = "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
        schema = f"{DATE} string, baseline_date string, {count_ddl}accepted boolean"
        df = small_table(
            self.store.spark, self.store.notes().get("decisions", []), schema
        )
        return df.withColumns({name: to_date(name) for name in (DATE, "baseline_date")})

    def update(self, df: DataFrame) -> DataFrame:
        """Evaluate unprocessed snapshots in ``df`` in date order and return all :meth:`decisions`.

        Raises ``ValueError`` if an unprocessed date precedes the last processed one, because later
        snapshots were not compared against it.
        """
        spark = self.store.spark
        processed = [day for day, *_ in self.store.notes().get("decisions", [])]
        df = df.select(*columns([*self._keys, *self._values, DATE]))
        snapshots = Snapshots(df, self._keys, self._values)
        pending = [day for day in snapshots.dates if day.isoformat() not in processed]
        if pending and processed and pending[0].isoformat() < processed[-1]:
            raise ValueError(f"{pending[0]} comes after {processed[-1]} was decided")
        with short_lived_scratch(spark):
            if len(pending) > 2:
                # Partition by date so each read scans one snapshot, regardless of input layout.
                backlog = snapshots.on(pending).hint("rebalance", DATE)
                partitioned = write_table(
                    backlog, make_scratch_folder(spark, "nights"), DATE
                )
                snapshots = replace(snapshots, rows=partitioned)
            for day in pending:
                with short_lived_scratch(spark):
                    self._decide(snapshots.on([day]), day)
        return self.decisions()

    def _decide(self, snapshot: DataFrame, day: date) -> None:
        baseline_date = self.store.notes().get("published")
        observation = Observation()
        baseline = self.published() if baseline_date else snapshot.limit(0)
        old, new = col(OLD_ROW), col(NEW_ROW)
        conditions = zip(
            _COUNT_COLUMNS,
            (old.isNull(), new.isNull(), old != new, old == new),
            strict=True,
        )
        pairs = pair_latest_rows(baseline, snapshot, self._keys, self._values)
        pairs = pairs.observe(
            observation, *[count_if(cond).alias(name) for name, cond in conditions]
        )
        pairs = stage(pairs.withColumn(DATE, date_literal(day)), "pairs")
        counts = [observation.get[name] for name in _COUNT_COLUMNS]
        accepted = baseline_date is None or sum(counts[:-1]) <= self._allowed * sum(
            counts
        )

        tables = {"quarantine": snapshot.filter(~all_not_null(self._keys))}
        if accepted:
            output_columns = *columns(self._keys), *unpack_struct(NEW_ROW, self._values)
            tables["published"] = pairs.filter(new.isNotNull()).select(*output_columns)
        if not accepted or baseline_date is None:
            rejected = pairs.filter(lit(not accepted))
            tables["held_back"] = list_differences(
                rejected, [DATE, *self._keys], self._values
            )
        with self.store.commit() as txn:
            txn.write_all(**tables)
            txn.notes["published"] = day.isoformat() if accepted else baseline_date
            decision = [day.isoformat(), baseline_date, *counts, accepted]
            txn.notes.setdefault("decisions", []).append(decision)
        _log.info("%s the night of %s", "published" if accepted else "held back", day)
