"""Find record boundaries in WARC files that are read in parallel.

Spark splits the files before every line that starts with the magic bytes ``WARC/``. Each *fragment*
is only a candidate record, since a payload may contain such lines or even entire archives. A
fragment's header gives the offset of its successor. The valid records are those reachable from the
start of the file by following successors; pointer jumping finds them in O(log n) passes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    sequence,
    sha1,
    shiftright,
    sort_array,
    struct,
    substring_index,
    unhex,
    when,
)

from tieout.sources.scratch import make_rolling_stage, stage

MAGIC = "WARC/"
BLANK_LINE = "\r\n\r\n"
_RECORD_DELIMITER = "\n" + MAGIC
_STRETCH_BITS = 16


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not extend from the start of a file to its end."""


def header_field(header: Column, name: str) -> Column:
    """Extract a header field by case-insensitive name, or null if it is missing."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def block_length(header: Column) -> Column:
    """Extract the header's ``Content-Length``, or null if it is missing."""
    pattern = r"(?i)\nContent-Length:[ \t]*(\d{1,15})[ \t]*(?:\r|\z)"
    return regexp_extract(header, pattern, 1).try_cast("long")


def read_verified_records(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read the valid records as ``file`` and ``value`` columns.

    ``value`` holds the record's bytes from its version onward, typed as a string. Nearly all
    records are a single fragment and come directly from the scan. Only those split by embedded
    magic bytes are shuffled and reassembled. Fragments are identified by digest, so the result
    does not depend on Spark using the same input splits for every scan.
    """
    fragments = spark.read.text(path, lineSep=_RECORD_DELIMITER).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        unhex(sha1("value")).alias("digest"),
        "value",
    )
    validated = _validate_candidates(_find_record_candidates(fragments), strict)
    is_complete = col("sound") & (col("successor") <= col("next"))
    incomplete_keys = stage(
        validated.filter(~is_complete).select("file", "digest").distinct(), "tangled"
    )
    if incomplete_keys.isEmpty():
        return fragments.select("file", "value")
    complete = fragments.join(incomplete_keys, ["file", "digest"], "left_anti").select(
        "file", "value"
    )
    parts, offsets = (
        df.join(incomplete_keys, ["file", "digest"], "left_semi")
        for df in (fragments, validated)
    )
    return complete.unionByName(
        _reassemble_records(parts.dropDuplicates(["file", "digest"]), offsets)
    )


def _find_record_candidates(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``start``, ``next`` and ``successor`` offsets, and its ``run``.

    ``next`` is the start of the following fragment. A run is a sequence of fragments that each
    point to the following one, and can only be entered at its first fragment. Pointer jumping then
    needs one node per run instead of one per record.
    """
    header = substring_index(concat("value", lit("\n")), BLANK_LINE, 1)
    has_version = col("head").rlike(rf"\A({MAGIC})?\d+\.\d+\r\n")
    record_size = (
        octet_length("head") + block_length(col("head")) + len(2 * BLANK_LINE + MAGIC)
    )
    metadata = stage(
        fragments.withColumn("head", header).select(
            "file",
            "split",
            "digest",
            monotonically_increasing_id().alias("order"),
            (octet_length("value").cast("long") + len(_RECORD_DELIMITER)).alias("size"),
            when(has_version, record_size).alias("span"),
        ),
        "fragments",
    )
    file_window = Window.partitionBy("file")
    split_window = Window.partitionBy("file", "split")
    splits = (
        metadata.groupBy("file", "split")
        .agg(F.sum("size").alias("bytes"))
        .withColumn(
            "before", F.sum("bytes").over(file_window.orderBy("split")) - col("bytes")
        )
        .withColumn("end", F.sum("bytes").over(file_window) - 1)
    )
    offsets = (
        metadata.withColumn("within", F.sum("size").over(split_window.orderBy("order")))
        .join(splits, ["file", "split"])
        .withColumn("next", col("before") + col("within"))
        .withColumn("start", col("next") - col("size"))
        .withColumn("successor", col("start") + col("span"))
        .select("file", "split", "digest", "start", "next", "successor", "end")
    )
    offsets = stage(offsets, "placed")
    jumps = offsets.filter(col("successor") != col("next"))
    jump_targets = jumps.select(
        "file", col("successor").alias("start"), lit(True).alias("entered")
    )
    offset_window = split_window.orderBy("start")
    follows_previous = lag("successor").over(offset_window).eqNullSafe(col("start"))
    runs = (
        offsets.join(jump_targets.distinct(), ["file", "start"], "left")
        .withColumn("opens", when(~follows_previous | col("entered"), col("start")))
        .withColumn("run", F.max("opens").over(offset_window))
    )
    return stage(runs.drop("entered", "opens"), "candidates")


def _find_reachable_runs(candidates: DataFrame) -> DataFrame:
    """Return ``file``, ``run`` and a ``reached`` flag. Each pass doubles the jump length."""
    stage_state = make_rolling_stage(candidates.sparkSession, "jumps")
    successor_in_file = when(col("successor") < col("end"), col("successor"))
    runs = candidates.groupBy("file", "run").agg(
        max_by(successor_in_file, "start").alias("jump")
    )
    state = stage_state(runs.withColumn("reached", col("run") == 0))
    while not state.filter((col("run") == 0) & col("jump").isNotNull()).isEmpty():
        next_jumps = state.select(
            "file", col("run").alias("jump"), col("jump").alias("further")
        )
        targets = state.filter("reached").select(
            "file", col("jump").alias("run"), lit(True).alias("landed")
        )
        joined = state.join(next_jumps, ["file", "jump"], "left").join(
            targets, ["file", "run"], "left"
        )
        reached = coalesce("landed", "reached").alias("reached")
        state = stage_state(
            joined.select("file", "run", col("further").alias("jump"), reached)
        )
    return state.drop("jump")


def _validate_candidates(candidates: DataFrame, strict: bool) -> DataFrame:
    """Flag candidates as ``sound`` if they are reachable and point to another record or EOF."""
    flagged = candidates.join(_find_reachable_runs(candidates), ["file", "run"])
    ends_at_eof = col("successor").eqNullSafe(col("end"))
    broken_chains = (
        flagged.filter("reached")
        .groupBy("file")
        .agg(F.max("start").alias("start"), bool_or(ends_at_eof).alias("closed"))
        .filter(~col("closed"))
    )
    if not strict:
        is_valid = coalesce("closed", "reached")
        return flagged.join(broken_chains, ["file", "start"], "left").withColumn(
            "sound", is_valid
        )
    if corrupt_files := broken_chains.head(5):
        locations = [
            f"{row.file} at byte {max(0, row.start - len(MAGIC))}"
            for row in corrupt_files
        ]
        raise CorruptArchiveError(f"no sound record in {', '.join(locations)}")
    return flagged.withColumn("sound", col("reached"))


def _reassemble_records(fragments: DataFrame, offsets: DataFrame) -> DataFrame:
    """Reassemble each valid record in ``offsets`` from the fragments it spans."""
    start_bucket, end_bucket = (
        shiftright(name, _STRETCH_BITS) for name in ("start", "successor")
    )
    records = offsets.filter("sound").select(
        "file",
        col("start").alias("record"),
        col("successor").alias("stop"),
        explode(sequence(start_bucket, end_bucket)).alias("stretch"),
    )
    sorted_values = sort_array(collect_list(struct("start", "value")))["value"]
    return (
        offsets.select("file", "digest", "start", start_bucket.alias("stretch"))
        .join(records, ["file", "stretch"])
        .filter((col("start") >= col("record")) & (col("start") < col("stop")))
        .join(fragments, ["file", "digest"])
        .groupBy("file", "record")
        .agg(array_join(sorted_values, _RECORD_DELIMITER).alias("value"))
        .drop("record")
    )
