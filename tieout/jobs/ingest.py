"""Ingest delivered files and text exports, quarantining invalid records.

Each job parses its input once and partitions the output by ``table=<name>``. Each partition is a
Parquet table. Jobs overwrite their previous output, so reruns do not create duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tieout.operators.deliveries import OK, parse_lines
from tieout.operators.diff import diff
from tieout.operators.exports import read_typed
from tieout.operators.pairing import union_all
from tieout.session import map_concurrently
from tieout.sources.csv_files import write_csv_folder
from tieout.sources.filesystem import join_path
from tieout.sources.tables import write_table
from tieout.validation import check_columns, check_names

_TABLE = "table"


def ingest_delivery(
    lines: DataFrame, names: Sequence[str], result_path: str
) -> DataFrame:
    """Parse raw lines using each file's header and return each line's outcome and fields.

    Valid lines go to ``<result_path>/table=records``. Other non-blank lines and invalid headers
    go to ``table=quarantine`` with their raw ``line_text`` and the reason in ``outcome``.
    """
    is_valid = col("outcome") == OK
    text = col("line_text")
    target_table = (
        when(is_valid, "records").when(text == "", "blank").otherwise("quarantine")
    )
    classified = parse_lines(lines, names).withColumns(
        {_TABLE: target_table, "line_text": when(~is_valid, text)}
    )
    stored = write_table(classified, result_path, partition_by=_TABLE)
    return stored.filter("line_number != 1").drop(_TABLE, "line_text")


def compare_deliveries(
    lines: DataFrame, keys: Sequence[str], values: Sequence[str], result_path: str
) -> DataFrame:
    """Compare the valid records of the old and new sides across all their files.

    Writes a CSV report to ``<result_path>/report`` and the output of :func:`ingest_delivery` to
    ``<result_path>/lines``.
    """
    check_columns(keys, values)
    parsed = ingest_delivery(lines, [*keys, *values], join_path(result_path, "lines"))
    records = parsed.filter(col("outcome") == OK)
    old, new = (records.filter(col("side") == side) for side in ("old", "new"))
    report = diff(old, new, keys, values, layout="type_first")
    return write_csv_folder(report, join_path(result_path, "report"))


def load_typed(
    exports: Mapping[str, DataFrame], schema: str, result_path: str
) -> DataFrame:
    """Parse text exports against a shared ``schema`` and return all rows with ``bad_columns``.

    Rows that parse successfully go to ``<result_path>/side=<side>/table=typed``. The rest go to
    the sibling ``table=quarantine`` partition with their ``raw`` fields.
    """
    target_schema = StructType.fromDDL(schema)
    check_names(target_schema.names, *[export.columns for export in exports.values()])
    is_valid = col("bad_columns").isNull()

    def load_side(side: str) -> DataFrame:
        classified = read_typed(exports[side], target_schema).withColumns(
            {
                _TABLE: when(is_valid, "typed").otherwise("quarantine"),
                "raw": when(~is_valid, col("raw")),
            }
        )
        stored = write_table(
            classified, join_path(result_path, f"side={side}"), partition_by=_TABLE
        )
        return stored.select(lit(side).alias("side"), "*").drop(_TABLE, "raw")

    spark = next(iter(exports.values())).sparkSession
    return union_all(map_concurrently(spark, load_side, exports))
