"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tieout.functions.columns import column, columns
from tieout.llm import batches
from tieout.llm.bins import BinGroup, plan_bins
from tieout.llm.rows import clean_text_column
from tieout.llm.vocabulary import get_tokenizer_path
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import stage
from tieout.sources.tables import small_table

CAPACITY = 2048
BYTE_TOKENIZER = "byte_bpe_50k.json"
_ENCODE_BYTES = 1 << 18
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SLOT_SCHEMA = (
    "length long, first long, stop long, each long, sequence long, offset long"
)


def tokenize_into_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and return ``doc_id, piece, start, length, ids``.

    ``ids`` holds token ids as little-endian uint32 values. Only documents longer than ``capacity``
    are split, and every piece after the first is full. Null or empty text yields only ``end_id``.
    Rows with null or duplicate document ids are processed normally. Other columns are ignored.
    """
    tokenizer_json = Path(
        tokenizer_path or get_tokenizer_path(BYTE_TOKENIZER)
    ).read_text("utf-8")
    use_word_cache = _splits_at_spaces(json.loads(tokenizer_json))
    texts_df = docs.select(
        column(id_column).alias("doc_id"), clean_text_column(text_column).alias("text")
    )

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in record_batches:
            encode = encode or _build_encoder(
                Tokenizer.from_str(tokenizer_json), use_word_cache
            )
            row_offset = 0
            for text_slice in batches.slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], encode(text_slice), end_id, capacity
                )
                row_offset += len(text_slice)

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both from 0 with no gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Bin packing is global:
    :func:`.bins.plan_bins` runs on the length histogram, which has at most ``capacity`` rows, and
    each piece is assigned a slot by its rank among pieces of the same length. Duplicate pieces get
    distinct slots, and empty input gives empty output. A length that is null or does not fit in a
    sequence raises an error.
    """
    spark = pieces.sparkSession
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    # Rank within salt buckets ("share") so that a very common length does not skew a single task.
    salt = pmod(xxhash64("doc_id", "piece"), get_shuffle_partitions(spark)).alias(
        "share"
    )
    salted_df = pieces.select(
        "length", salt, struct(*columns(passthrough_columns)).alias("own")
    )
    salted_df = stage(salted_df, "pieces", compression="zstd")
    bucket_counts_df = stage(salted_df.groupBy("length", "share").count(), "shares")
    plan = plan_bins(
        dict(bucket_counts_df.groupBy("length").sum("count").head(capacity + 1)),
        capacity,
    )
    slots_df = broadcast(small_table(spark, list(_iter_slots(plan)), _SLOT_SCHEMA))

    # Each bucket covers a contiguous rank range, so it joins only the few slots overlapping it.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    bucket_slots_df = (
        bucket_counts_df.withColumn("earlier", running_count - col("count"))
        .join(slots_df, "length")
        .filter("first < earlier + count AND stop > earlier")
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "own.doc_id", "own.piece"
    )
    ranked_df = salted_df.withColumn("place", row_number().over(bucket_window) - 1)
    rank = col("earlier") + col("place")
    rank_in_slot = rank - col("first")
    return (
        ranked_df.join(bucket_slots_df, ["length", "share"])
        .filter((rank >= col("first")) & (rank < col("stop")))
        .select(
            "own.*",
            (col("sequence") + call_function("div", rank_in_slot, col("each"))).alias(
                "sequence_id"
            ),
            (col("offset") + rank_in_slot % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id, ids, doc_ids, lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _iter_slots(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row with the rank range and start position per group and length."""
    next_rank_by_length: dict[int, int] = {}
    sequence_id = 0
    for contents, num_bins in plan:
        offset = 0
        for length, pieces_per_bin in contents:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + pieces_per_bin * num_bins
            yield length, first_rank, next_rank_by_length[
                length
            ], pieces_per_bin, sequence_id, offset
            offset += pieces_per_bin * length
        sequence_id += num_bins


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = tokens.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        tokens.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts), end_id
    )
    piece_offsets = batches.sizes_to_offsets(token_counts // capacity + 1)
    doc_indices = batches.get_parent_indices(piece_offsets)
    piece_indices = batches.get_local_indices(piece_offsets)
    stop = token_counts[doc_indices] % capacity + 1 + piece_indices * capacity
    start = np.maximum(stop - capacity, 0)
    piece_bytes = batches.from_bytes(
        token_ids.view(np.uint8), 4 * batches.sizes_to_offsets(stop - start)
    )
    arrays = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        start,
        stop - start,
    ]
    names = ["doc_id", "piece", "start", "length", "ids"]
    return pa.record_batch([*arrays, piece_bytes.cast(pa.binary())], names)


def _splits_at_spaces(tokenizer_config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span two words."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or " " in added_token["content"]
            for added_token in tokenizer_config.get("added_tokens", [])
        )
    )


def _build_encoder(
    tokenizer: Tokenizer, use_word_cache: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-token-id encoder. With ``use_word_cache``, encode each distinct word once."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, split: bool = False) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            inputs, is_pretokenized=split, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    if not use_word_cache:
        return lambda texts: encode(texts.to_pylist())

    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(False), np.int64)
    is_word_start_byte = np.arange(256) > ord(" ")
    is_word_start_byte[_UNICODE_SPACE_LEAD_BYTES] = False
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths = np.pad(
            token_byte_lengths, (0, max(0, token_id + 1 - len(token_byte_lengths)))
        )
        token_byte_lengths[token_id] = len(added_token.content.encode())
        is_word_start_byte[added_token.content.encode()[0]] = False

    def encode_words(words: pa.Array) -> pa.ListArray:
        texts = words.cast(pa.large_string()).to_pylist()
        word_chunks = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        token_ids = encode(word_chunks, split=True).flatten().to_numpy()
        unseen_ids = np.unique(token_ids[token_byte_lengths[token_ids] == 0]).tolist()
        token_byte_lengths[unseen_ids] = [
            len(tokenizer.id_to_token(token_id)) for token_id in unseen_ids
        ]
        token_offsets = np.searchsorted(
            batches.sizes_to_offsets(token_byte_lengths[token_ids]),
            batches.flatten_to_bytes(words)[1],
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    word_cache = batches.WordCache(encode_words, _ENCODE_BYTES)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        data, byte_offsets = batches.flatten_to_bytes(texts)
        split_mask = (data == ord(" ")) & is_word_start_byte[np.roll(data, -1)]
        # Never split at a text's last byte: the lookahead byte belongs to the next text.
        split_mask[byte_offsets[byte_offsets > 0] - 1] = False
        words, word_offsets = batches.split_before(data, byte_offsets, split_mask)
        return batches.concat_lists(word_cache(words), word_offsets)

    return encode_texts
