"""Order-independent checksums for groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    sha2,
    shiftleft,
    shiftright,
    xxhash64,
)

_NUM_HASHES = 2
# Split each hash into three signed parts of this many bits so sums over 8e12 rows cannot overflow.
_PART_BITS = 21


def multiset_digest(fields: Sequence[Column]) -> Column:
    """Aggregate a group's rows, including duplicates, into a 64-character hex digest.

    Two independent hashes of each row are summed exactly, so Spark can partially aggregate before
    the shuffle with a few bytes of state per group, regardless of its size. The digest detects
    accidental differences but does not protect against deliberate collisions.
    """
    sums = [count("*"), *map(F.sum, digest_parts(fields))]
    return sha2(concat_ws(":", *[part.cast("string") for part in sums]), 256)


def digest_parts(fields: Sequence[Column]) -> list[Column]:
    """Return the per-row hash parts summed by :func:`multiset_digest`."""
    # Spark's hash skips nulls, so prefix each field with a null indicator.
    hash_inputs = [part for field in fields for part in (field.isNull(), field)]
    return [
        shiftright(
            shiftleft(xxhash64(lit(seed), *hash_inputs), bit_offset), 64 - _PART_BITS
        )
        for seed in range(_NUM_HASHES)
        for bit_offset in (0, _PART_BITS, 2 * _PART_BITS)
    ]
