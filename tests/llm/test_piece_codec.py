"""Test streaming Viterbi encoding against full-text Viterbi, and encode/decode round trips."""

import random
from itertools import cycle, islice

import numpy as np
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support import collect_rows, table
from tieout.llm import plans
from tieout.llm.piece_codec import (
    StreamingViterbi,
    decode,
    encode,
    compute_piece_scores,
    stream_token_ids,
)
from tieout.llm.vocabulary import PIECE_MODEL, get_tokenizer_path


def reference_viterbi_encode(texts: list[str], vocabulary) -> list[list[int]]:
    scores = compute_piece_scores(vocabulary).tolist()
    vocab_entries = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in vocab_entries
        if piece_id != vocabulary.unknown
    }

    def encode_bytes(data: bytes) -> list[int]:
        best_paths = [(0, [])]
        for stop in range(1, len(data) + 1):
            starts = range(max(0, stop - 48), stop)
            edges = [
                (i, piece_to_id[data[i:stop]])
                for i in starts
                if data[i:stop] in piece_to_id
            ]
            start, piece_id = max(
                edges, key=lambda edge: best_paths[edge[0]][0] + scores[edge[1]]
            )
            best_paths.append(
                (
                    best_paths[start][0] + scores[piece_id],
                    [*best_paths[start][1], piece_id],
                )
            )
        return best_paths[-1][1]

    return [encode_bytes(f" {text}".encode()) for text in texts]


def test_token_ids_match_full_text_viterbi(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        generate_text(rng, language, 150) for language in SYLLABLES
    ] + EDGE_CASE_TEXTS[2:]
    texts += [char * size for char in "-= a" for size in (15, 17, 131)]
    texts += ["".join(rng.choices("the in-=\né�", k=80)) for _ in range(60)]
    texts += ["-" * 5001, "x " + "a" * 3000 + " y", "".join(rng.choices("at", k=6000))]
    docs_df = table(spark, [(text,) for text in texts], "text string")
    actual = [
        ids for (ids,) in collect_rows(docs_df.select(encode(docs_df.text, vocabulary)))
    ]
    assert actual == reference_viterbi_encode(texts, vocabulary)
    scores = compute_piece_scores(vocabulary)
    assert actual == [
        list(stream_token_ids(f" {text}".encode(), vocabulary, scores))
        for text in texts
    ]


def test_unbounded_stream_yields_ids_incrementally(vocabulary):
    text = generate_text(random.Random(2), "en", 50)
    (text_ids,) = reference_viterbi_encode([text], vocabulary)
    id_stream = stream_token_ids(
        cycle(f" {text}".encode()), vocabulary, compute_piece_scores(vocabulary)
    )
    assert list(islice(id_stream, 3 * len(text_ids))) == 3 * text_ids


def test_streaming_viterbi_commits_ids_with_bounded_lag(vocabulary):
    text = generate_text(random.Random(1), "en", 400).replace(" ", "")
    data = f" {text}".encode()
    committed = {}
    max_offset = 0
    viterbi = StreamingViterbi(vocabulary, compute_piece_scores(vocabulary), 1)
    for position, byte in enumerate(data, 1):
        for _, offsets, piece_ids in viterbi.feed(
            np.array([byte]), int(position < len(data))
        ):
            committed[offsets[0]], max_offset = piece_ids[0], max(
                max_offset, offsets[0]
            )
        assert len(viterbi.window[0]) <= 48 and position - max_offset <= 48
    assert [
        [committed[offset] for offset in sorted(committed)]
    ] == reference_viterbi_encode([text], vocabulary)


def test_edge_case_texts_round_trip(odd_docs, no_docs, vocabulary):
    decoded_col = decode(encode(col("text"), vocabulary), vocabulary)
    assert collect_rows(odd_docs.select(decoded_col)) == collect_rows(
        odd_docs.select("text")
    )
    assert collect_rows(odd_docs.select(encode(col("text"), vocabulary)))[:2] == [
        (None,),
        ([],),
    ]
    assert no_docs.select(decoded_col).collect() == []


def test_sentencepiece_decodes_encoded_sample_documents(spark, data_dir):
    folder = data_dir / "sf0.001"
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    docs_df = spark.read.parquet(str(folder / "documents.parquet"))
    rows = plans.piece_round_trip(spark, str(folder)).join(docs_df, "doc_id").collect()
    assert all(row.round_trip and processor.decode(row.ids) == row.text for row in rows)
    reference_token_count = sum(len(processor.encode(row.text)) for row in rows)
    assert (
        len(rows) == docs_df.count()
        and sum(row.n_ids for row in rows) <= reference_token_count
    )


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    ids_with_bos_eos = processor.encode("Grüße 📎", add_bos=True, add_eos=True)
    # Synthetic, deliberately corrupt IDs: out of range, null, unknown, and a truncated UTF-8 sequence.
    id_lists = [
        ids_with_bos_eos,
        None,
        [],
        [-1, 10**6, None, 0],
        [processor.piece_to_id("<0xC3>")],
    ]
    ids_df = table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    actual = [
        text for (text,) in collect_rows(ids_df.select(decode(ids_df.ids, vocabulary)))
    ]
    assert actual == ["Grüße 📎", None, "", "�" * 4, "�"]
