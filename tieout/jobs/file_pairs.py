"""Compare many pairs of CSV files in one run, rejecting pairs with a missing or malformed file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from tieout.functions.columns import key_text
from tieout.operators.diff import diff
from tieout.operators.joins import lookup
from tieout.operators.pairing import union_all
from tieout.sources import filesystem
from tieout.sources.csv_blocks import FILE, load_raw_lines, parse_lines
from tieout.sources.csv_files import write_csv_folder
from tieout.sources.scratch import stage
from tieout.sources.tables import small_table
from tieout.validation import check_columns

REFUSED = "Refused"


def compare_file_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    result_path: str,
) -> DataFrame:
    """Return the cell-level diff of ``old_path`` and ``new_path`` for each ``pair_id``.

    A pair with a missing or malformed file yields a single row of type Refused, since comparing it
    would report false differences or miss real ones. Other pairs are unaffected. The report is
    written to ``<result_path>/report`` and the rejected files are listed, with reasons, in
    ``<result_path>/refusals``. Both overwrite existing output.

    Pairs are joined to the folder listings in Spark instead of being collected to the driver. Each
    file is parsed once, large files are split across tasks, and a single join compares all pairs.
    """
    check_columns(["pair_id", *keys] if keys else keys, values)
    files, records = _load_file_pairs(pairs, [*keys, *values], result_path)

    invalid_files = files.dropna(subset="problem").drop(FILE)
    rejected_pairs = invalid_files.select(
        "pair_id", lit(REFUSED).alias("type")
    ).distinct()
    valid = stage(files.join(rejected_pairs, "pair_id", "left_anti"), "files")
    old, new = (
        lookup(
            records,
            valid.filter(col("side") == side).select(FILE, "pair_id"),
            [FILE],
            "inner",
        )
        for side in ("old", "new")
    )
    diffs = diff(old, new, ["pair_id", *keys], values).select(
        "pair_id",
        "type",
        key_text(keys).alias("key"),
        "column_name",
        "old_value",
        "new_value",
    )
    write_csv_folder(invalid_files, filesystem.join_path(result_path, "refusals"))
    report = write_csv_folder(
        union_all([diffs, rejected_pairs]), filesystem.join_path(result_path, "report")
    )
    # An all-null key renders as an empty string, which CSV cannot distinguish from null.
    key = when(col("type") != REFUSED, coalesce("key", lit("")))
    return report.withColumns({"pair_id": col("pair_id").cast("bigint"), "key": key})


def _load_file_pairs(
    pairs: DataFrame, names: Sequence[str], result_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the referenced files, with any error in ``problem``, and their parsed records."""
    spark = pairs.sparkSession
    requested, folders = _resolve_file_paths(pairs)
    for output in ("report", "refusals"):
        if (
            filesystem.qualify_path(spark, filesystem.join_path(result_path, output))
            in folders
        ):
            raise ValueError(f"result path {result_path} holds some of the inputs")

    lines = load_raw_lines(spark.read, folders)
    requested_paths = requested.select("path", lit(True).alias("named")).distinct()
    listing = stage(
        _list_scanned_files(lines).join(requested_paths, "path", "left").fillna(False),
        "listing",
    )
    if (file_filter := _build_file_filter(listing)) is not None:
        lines = load_raw_lines(spark.read, folders, file_filter)
    parsed = parse_lines(lines, names)
    unparsed_reason = when(col("named"), "no_header").otherwise("absent")
    problem = when(col(FILE).isNull(), unparsed_reason).otherwise(col("problem"))
    files = requested.join(listing, "path", "left").join(parsed.files, "path", "left")
    files = files.select(
        "pair_id", "side", "path", problem.alias("problem"), "detail", FILE
    )
    return stage(files, "files"), parsed.records


def _resolve_file_paths(pairs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the qualified ``path`` per ``pair_id`` and ``side``, and existing parent folders."""
    spark = pairs.sparkSession
    unpivot_expr = (
        "stack(2, 'old', string(old_path), 'new', string(new_path)) AS (side, path)"
    )
    files = pairs.selectExpr("bigint(pair_id) AS pair_id", unpivot_expr)
    files = files.withColumn("name", substring_index("path", "/", -1))
    folder = expr("left(nullif(path, ''), length(path) - length(name))")
    files = stage(files.withColumn("folder", folder), "files")
    qualified_dirs = {
        raw_dir: filesystem.qualify_path(spark, raw_dir or ".")
        for (raw_dir,) in files.select("folder").dropna().distinct().collect()
        if filesystem.is_folder(spark, raw_dir or ".")
    }
    prefixes = [
        (raw_dir, filesystem.join_path(uri, ""))
        for raw_dir, uri in qualified_dirs.items()
    ]
    files = files.join(
        small_table(spark, prefixes, "folder string, home string"), "folder", "left"
    )
    path = coalesce(concat("home", "name"), "path").alias("path")
    return files.select("pair_id", "side", path), sorted(set(qualified_dirs.values()))


def _list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of the scan, including zero-byte files."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    return listing.select(_uri_to_hadoop_path("value").alias("path"))


def _build_file_filter(listing: DataFrame) -> Column | None:
    """Build a filter to prune unreferenced files, using the shorter include or exclude list."""
    counts = dict(listing.groupBy("named").count().collect())
    if False not in counts:
        return None
    include = counts.get(True, 0) < counts[False]
    paths = [
        path
        for (path,) in listing.filter(col("named") == include).select("path").collect()
    ]
    return _uri_to_hadoop_path("_metadata.file_path").isin(paths) == include


def _uri_to_hadoop_path(uri_column: str) -> Column:
    """Convert a column of file URIs to Hadoop path strings."""
    decoded = url_decode(replace(uri_column, lit("+"), lit("%2B")))
    return regexp_replace(decoded, "^([^/]*):///", "$1:/")
