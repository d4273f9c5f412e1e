"""Text normalization and metrics. Only longest common subsequence (LCS) needs a Python UDF."""

import re
import sys
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    java_method,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITE_SPACE = r"[ \t\r\n]+"
_WORD = re.compile(r"[^ \t\r\n]+")
# Provided by ICU, which is on the classpath of every Spark 4 installation.
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_WORDS_PER_BLOCK = 8192


def composed(text: Column) -> Column:
    """Normalize text to Unicode NFC, skipping ASCII text because it is already normalized."""
    nfc_text = java_method(lit(_NORMALIZER), lit("compose"), text, lit(False))
    return when(octet_length(text) > F.length(text), nfc_text).otherwise(text)


def normalized(text: Column) -> Column:
    """Normalize to lowercase NFC, trimming and collapsing whitespace. Blank text becomes null."""
    collapsed = trim(regexp_replace(composed(text), _WHITE_SPACE, " "))
    return when(text.rlike(_WORD.pattern), lower(collapsed))


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, carriage returns and line feeds."""
    return regexp_replace(text, _WHITE_SPACE, "")


def word_overlap(old: Column, new: Column) -> Column:
    """Return a struct of word counts for two non-null strings.

    The fields are ``old_words``, ``new_words`` and ``kept_words`` (the word-level LCS length).
    """

    @arrow_udf("struct<old_words: int, new_words: int, kept_words: int>")
    def count_words(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        counts = []
        for old_text, new_text in zip(
            old_batch.to_pylist(), new_batch.to_pylist(), strict=True
        ):
            before = _WORD.findall(old_text)
            after = _WORD.findall(new_text)
            counts.append(
                (len(before), len(after), common_subsequence_length(before, after))
            )
        fields = [
            (name, pa.int32()) for name in ("old_words", "new_words", "kept_words")
        ]
        return pa.array(counts, pa.struct(fields))

    return count_words(old, new)


def common_subsequence_length(first: Sequence[str], second: Sequence[str]) -> int:
    """Return the length of the longest common subsequence, using linear memory.

    Applies the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001) to blocks of
    ``first``, propagating carry bits from each block to the next.
    """
    length = 0
    carries = [0] * len(second)
    for start in range(0, len(first), _WORDS_PER_BLOCK):
        block = first[start : start + _WORDS_PER_BLOCK]
        position_masks = defaultdict(int)
        for index, word in enumerate(block):
            position_masks[word] |= 1 << index
        unmatched = block_mask = (1 << len(block)) - 1
        for index, word in enumerate(second):
            matches = unmatched & position_masks.get(word, 0)
            total = unmatched + matches + carries[index]
            carries[index] = total >> len(block)
            unmatched = (total | (unmatched - matches)) & block_mask
        length += len(block) - unmatched.bit_count()
    return length
