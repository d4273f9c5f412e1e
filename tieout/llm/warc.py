"""Write web pages as WARC 1.1 archives and read archives in parallel."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring,
    substring_index,
    when,
)

from tieout.functions.columns import column
from tieout.llm.rows import attach
from tieout.llm.warc_chains import (
    BLANK_LINE,
    MAGIC,
    block_length,
    header_field,
    read_verified_records,
)
from tieout.sources.scratch import stage
from tieout.sources.tables import make_overwrite_writer

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
# Small payloads are never deduplicated, but above this many copies they would skew the shuffle.
_HOT_KEY_THRESHOLD = 1000


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    *,
    revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    compression: str = "none",
) -> None:
    """Write one WARC record per row and one file per task, overwriting the output directory.

    The payload column is binary or UTF-8 text; null is treated as empty. Identical payloads of at
    least ``revisit_bytes`` are deduplicated: the row with the largest ID is written as a response,
    and the others as revisit records that refer to it and omit the payload. Duplicate rows produce
    duplicate records. A row with a null ID is always a response. A null URL becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Other columns are ignored, and
    empty input produces an empty archive. Files written with ``compression="gzip"`` are not
    splittable, so each is read by a single task.
    """
    rows = pages.select(
        column(id_column).cast("long").alias("page_id"),
        coalesce(column(url_column), lit(_DEFAULT_URL)).alias("url"),
        coalesce(column(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    original_id = F.max(when(octet_length("payload") >= revisit_bytes, col("page_id")))
    originals = stage(
        rows.groupBy("digest")
        .agg(original_id.alias("original"), count("*").alias("copies"))
        .filter(
            col("copies") > when(isnull("original"), _HOT_KEY_THRESHOLD).otherwise(1)
        ),
        "originals",
    )
    is_revisit = coalesce(col("page_id") != col("original"), lit(False))
    block = concat(
        lit(_HTTP_HEADER.encode()), when(is_revisit, lit(b"")).otherwise(col("payload"))
    )
    timestamp = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws("\r\n", lit(f"{MAGIC}1.1"), *lines)
    record = concat(header, lit(BLANK_LINE), block.cast("string"))
    records = attach(rows, originals, "digest", "copies").select(record)
    make_overwrite_writer(records, path).text(
        str(path), compression=compression, lineSep=BLANK_LINE
    )


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the WARC files at ``path`` as one row per record, ignoring magic bytes in payloads.

    Returns ``file, record_type, record_id, url, page_id, refers_to, declared_digest, header`` and
    ``payload``, the content block without any HTTP header. Missing fields are null. A truncated or
    corrupt file raises :class:`.warc_chains.CorruptArchiveError`; with ``strict=False``, the
    records before the corruption are returned instead.
    """
    header, value = col("header"), col("value")
    block = substring(
        value.cast("binary"),
        octet_length(header) + len(BLANK_LINE) + 1,
        block_length(header),
    )
    is_http = lower(header_field(header, "Content-Type")).startswith("application/http")
    http_header = substring_index(col("block").cast("string"), BLANK_LINE, 1)
    payload_offset = when(
        is_http, octet_length(http_header) + len(BLANK_LINE)
    ).otherwise(0)
    return (
        read_verified_records(spark, str(path), strict)
        .withColumn("header", substring_index(value, BLANK_LINE, 1))
        .withColumn("block", block)
        .select(
            "file",
            header_field(header, "WARC-Type").alias("record_type"),
            header_field(header, "WARC-Record-ID").alias("record_id"),
            header_field(header, "WARC-Target-URI").alias("url"),
            header_field(header, "Page-ID").try_cast("long").alias("page_id"),
            header_field(header, "WARC-Refers-To").alias("refers_to"),
            header_field(header, "WARC-Payload-Digest").alias("declared_digest"),
            regexp_replace(header, rf"\A({MAGIC})?", MAGIC).alias("header"),
            substr("block", payload_offset + 1).alias("payload"),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace each record's payload with ``payload_bytes`` and ``payload_digest`` (SHA-1).

    Both are computed from the payload as read. A revisit inherits them from the record it refers
    to, plus that record's page ID as ``original_page``; all three are null if it is missing.
    """
    size = octet_length("payload").cast("long")
    metadata = records.withColumns(
        {"payload_bytes": size, "payload_digest": sha1("payload")}
    )
    metadata = stage(metadata.drop("payload", "header"), "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.filter(~is_revisit)
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "payload_digest")
    targets = non_revisits.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page"),
        "payload_bytes",
        "payload_digest",
    ).dropDuplicates(["refers_to"])
    originals = stage(
        revisits.groupBy("refers_to").count().join(targets, "refers_to"), "originals"
    )
    resolved = attach(revisits, originals, "refers_to", "count").drop("count")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from a page and its payload, so revisits can derive the same ID."""
    hex_digest = md5(
        concat_ws(" ", coalesce(col(id_column).cast("string"), "url"), "digest")
    )
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
