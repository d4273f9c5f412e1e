"""Reconciliation of two streaming sources that capture each record at about the same time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from tieout.functions.columns import any_of, columns
from tieout.functions.values import identity_text
from tieout.operators.joins import balanced_join
from tieout.operators.pairing import NEW_ROW, OLD_ROW, cells_of, pack_values
from tieout.sources.store import Step
from tieout.streaming.job import MicroBatch, StreamJob

_COPY = "_copy"


class SourceMatch(StreamJob):
    """Matches rows from two sources (``source_name``) by key, within a ``seen_at`` tolerance.

    An unmatched row is reported immediately and retracted if a match arrives later. There is no
    watermark, so late rows are never dropped. Exact duplicates are removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        sources: tuple[str, str],
        within: timedelta = timedelta(hours=1),
    ):
        logs = {"copies": list(keys), "pairs": (), "unpaired": (), "withdrawn": ()}
        super().__init__(spark, path, keys, values, logs)
        self._sides = dict(zip((OLD_ROW, NEW_ROW), sources, strict=True))
        self._reach = within // timedelta(microseconds=1)

    def result(self) -> DataFrame:
        """Return pairs and unmatched rows with times and outcome (agree, differ, <source>_only)."""
        key_cols = columns(self.keys)
        record = col(_COPY)
        source = record["source_name"]
        pairs = self.store.read("pairs")
        has_mismatch = any_of(cell.differs for cell in cells_of(pairs, self.values))
        matched = pairs.select(
            *key_cols,
            *[
                col(row)["seen_at"].alias(f"{name}_seen_at")
                for row, name in self._sides.items()
            ],
            when(has_mismatch, "differ").otherwise("agree").alias("outcome"),
        )
        unmatched = self._without(
            self.store.read("unpaired"), self.store.read("withdrawn")
        ).select(
            *key_cols,
            *[when(source == name, record["seen_at"]) for name in self._sides.values()],
            concat(source, lit("_only")),
        )
        return matched.union(unmatched)

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        filtered = rows.filter(col("source_name").isin(*self._sides.values()))
        records = pack_values(
            filtered, self.keys, ["source_name", "seen_at", *self.values], _COPY
        )
        row_text = identity_text(struct(*columns(records.columns)), records.schema)
        return self._unseen(records, unhex(sha2(row_text, 256)), step)

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        stored_batch = step.write(
            "copies", batch.rows.withColumn("_seen", _seen_at_micros())
        )
        incoming = stored_batch.drop("_seen")
        if self._has("copies"):
            history = self._within_reach(
                batch.narrow(self.store, "copies"), stored_batch
            )
            pairs = self._pair(incoming, incoming.union(history)).union(
                self._pair(history, incoming)
            )
        else:
            pairs = self._pair(incoming, incoming)
        record = explode(array(OLD_ROW, NEW_ROW)).alias(_COPY)
        matched = (
            step.write("pairs", pairs).select(*columns(self.keys), record).distinct()
        )
        step.write_all(
            unpaired=self._without(incoming, matched),
            withdrawn=self._without(matched, incoming),
        )

    def _within_reach(self, history: DataFrame, incoming: DataFrame) -> DataFrame:
        """Filter stored records to the batch's time range, extended by the match tolerance."""
        min_ts, max_ts = (
            ts or 0 for ts in incoming.agg(F.min("_seen"), F.max("_seen")).first()
        )
        is_in_range = col("_seen").between(min_ts - self._reach, max_ts + self._reach)
        return history.filter(is_in_range).drop("_seen")

    def _pair(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join on key and time bin, so a hot key's rows are only compared when close in time."""
        seen_at = _seen_at_micros()
        bin_width = 2 * self._reach + 1

        def to_bin(ts: Column) -> Column:
            return ts - pmod(ts, bin_width)

        def prepare_join_side(df: DataFrame, side: str, time_bin: Column) -> DataFrame:
            rows = df.filter(col(_COPY)["source_name"] == self._sides[side])
            return rows.select(
                *columns(self.keys), time_bin.alias("_slot"), col(_COPY).alias(side)
            )

        bins = array_distinct(
            array(to_bin(seen_at - self._reach), to_bin(seen_at + self._reach))
        )
        joined = balanced_join(
            prepare_join_side(left, OLD_ROW, explode(bins)),
            prepare_join_side(right, NEW_ROW, to_bin(seen_at)),
            [*self.keys, "_slot"],
        )
        time_diff = unix_micros(f"{OLD_ROW}.seen_at") - unix_micros(
            f"{NEW_ROW}.seen_at"
        )
        return joined.filter(F.abs(time_diff) <= self._reach).drop("_slot")

    def _without(self, records: DataFrame, excluded: DataFrame) -> DataFrame:
        return records.join(excluded, [*self.keys, _COPY], "left_anti")


def _seen_at_micros() -> Column:
    return unix_micros(col(_COPY)["seen_at"])
