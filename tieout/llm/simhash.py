"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from tieout.functions.columns import column
from tieout.llm.components import find_component_roots
from tieout.llm.rows import attach, deduplicate_by_group, row_key
from tieout.llm.vantage import spanning_edges
from tieout.sources.scratch import stage

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], "int64"
        )

    return simhash(text.cast("string").cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``root`` and ``component_id`` for each row.

    Fingerprints within a Hamming distance of ``distance`` are connected. ``component_id`` is the
    minimum id in a row's connected component and ``root`` is the minimum fingerprint. Fingerprints
    are deduplicated before the search, so exact duplicates do not add to its cost.

    Null and empty texts are duplicates of each other. Duplicate input rows are preserved. A row
    with a null id belongs to a component, but nulls are ignored when choosing ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stage(
        docs.select(
            column(id_column).alias("doc_id"),
            row_key(id_column, text_column).alias("row_key"),
            fingerprint(column(text_column), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("rows")
        ),
        "distinct",
    )
    roots = find_component_roots(spanning_edges(nodes, distance, shard_size))
    joined = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_with_roots = stage(
        joined.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    components = stage(
        nodes_with_roots.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("members"))
        .filter(col("members") > 1),
        "components",
    )
    duplicates = stage(
        attach(nodes_with_roots, components, "root", "members").filter(
            "members > 1 OR rows > 1"
        ),
        "shared",
    )
    return attach(fingerprints, duplicates, "fingerprint", "rows").select(
        "doc_id",
        "row_key",
        "fingerprint",
        coalesce("root", "fingerprint").alias("root"),
        coalesce("component_id", "first_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep only the row with the minimum id in each group from :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    representatives = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    return deduplicate_by_group(docs, representatives, "root", id_column, text_column)
