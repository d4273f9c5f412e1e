"""Corpus operator plans over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Plans that train a model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    transform,
    when,
)

from tieout.llm import (
    class_ngrams,
    html_text,
    language,
    packing,
    piece_codec,
    toxicity,
    warc,
)
from tieout.llm.digest_index import DigestIndex
from tieout.llm.html_examples import generate_labelled_pages
from tieout.llm.search import top_k
from tieout.llm.simhash import near_duplicate_groups
from tieout.llm.vocabulary import PieceVocabulary
from tieout.sources.scratch import make_scratch_folder
from tieout.sources.tables import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(0, of=5))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    tree = html_text.fit_block_tree(generate_labelled_pages(spark))
    pages = html_text.extract_text(read_table(spark, folder, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained on six of seven folds."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, of=7)
    model = class_ngrams.fit_class_model(docs.filter(~held_out))
    return class_ngrams.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    vocabulary = PieceVocabulary()
    docs = _read_documents(spark, folder)
    encoded = docs.withColumn("ids", piece_codec.encode(col("text"), vocabulary))
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").cast("long").alias("n_ids"),
        piece_codec.decode(col("ids"), vocabulary)
        .eqNullSafe(col("text"))
        .alias("round_trip"),
    )


def exact_duplicates(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Map each document to the copy that deduplication keeps; write the index to ``output_path``."""
    index = DigestIndex(spark, output_path or make_scratch_folder(spark, "index"))
    digest_hex = lower(F.hex("digest")).alias("text_sha256")
    flagged_docs = index.add(_read_documents(spark, folder))
    return flagged_docs.select("doc_id", "keep_id", "group_size", "kept", digest_hex)


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to ``output_path`` as WARC files and return the records read back."""
    archive_path = output_path or make_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_path, revisit_bytes=1000
    )
    return warc.resolve_revisits(warc.read_archives(spark, archive_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize vectors to steps of 1/64 and find every 20th one's top 20 inner-product neighbors."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(64 * value.cast("double")))

    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantize))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    pieces = packing.tokenize_into_pieces(_read_documents(spark, folder))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three of four folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    labels = read_table(spark, folder, "labels").filter(~_in_fold(2, of=4))
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", "held_out", "score", predicted.alias("predicted"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
