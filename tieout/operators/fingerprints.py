"""Fingerprint groups of rows to verify a copy without transferring the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from tieout.functions.columns import any_of, column, columns
from tieout.functions.digests import digest_parts, multiset_digest
from tieout.functions.values import identity_text
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.joins import semi_join
from tieout.operators.pairing import (
    IS_OLD,
    NEW_ROW,
    OLD_ROW,
    align_column_types,
    pair_rows,
    union_sides,
)
from tieout.sources.scratch import stage
from tieout.validation import check_columns


def fingerprint_groups(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and an order-independent ``fingerprint`` of ``values``."""
    check_columns(keys, values, df.columns)
    serialized = [
        identity_text(column(name), df.schema[name].dataType) for name in values
    ]
    return df.groupBy(*columns(keys)).agg(
        count("*").alias("row_count"), multiset_digest(serialized).alias("fingerprint")
    )


def compare_fingerprints(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two :func:`fingerprint_groups` results and label groups new, missed, same or changed."""
    pairs = pair_rows(
        old,
        new,
        keys,
        ["row_count", "fingerprint"],
        null_safe_keys=True,
        hot_keys=NO_HOT_KEYS,
    )
    old_row, new_row = col(OLD_ROW), col(NEW_ROW)
    verdict = (
        when(old_row.isNull(), "new")
        .when(new_row.isNull(), "missed")
        .when(old_row["fingerprint"] == new_row["fingerprint"], "same")
        .otherwise("changed")
    )
    return pairs.select(
        *columns(keys),
        coalesce(old_row["row_count"], lit(0)).alias("old_rows"),
        coalesce(new_row["row_count"], lit(0)).alias("new_rows"),
        old_row["fingerprint"].alias("old_fingerprint"),
        new_row["fingerprint"].alias("new_fingerprint"),
        verdict.alias("verdict"),
    )


def filter_to_differing_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop the keys whose rows are identical on both sides, using null-safe equality.

    This is most useful for wide, nearly identical tables, such as a replica and its source. Only a
    hash and a fingerprint are shuffled per key, and only rows of differing keys are kept, with no
    limit on their number. Spark broadcasts their hashes if they fit ``autoBroadcastJoinThreshold``.
    """
    check_columns(keys, values, old.columns, new.columns)
    key_hash = xxhash64(*columns(keys))
    names = [*keys, *values]
    old, new = (
        df.withColumn("_hash", key_hash) for df in align_column_types(old, new, keys)
    )
    unioned = union_sides(old, new, ["_hash", *names])
    serialized = [
        identity_text(column(name), unioned.schema[name].dataType) for name in names
    ]
    sign = when(col(IS_OLD), 1).otherwise(-1)
    differs = any_of(
        F.sum(sign * part) != 0 for part in [lit(1), *digest_parts(serialized)]
    )
    compared = unioned.groupBy("_hash").agg(differs.alias("_differs"))
    differing_hashes = stage(compared.filter("_differs").select("_hash"), "hashes")
    old, new = (
        semi_join(df, differing_hashes, ["_hash"]).drop("_hash") for df in (old, new)
    )
    return old, new
