"""From raw documents to packed training sequences: filter, deduplicate, tokenise, pack.

``sf_dir`` is a directory with the Parquet tables ``documents`` (doc_id, text, lang and any extra
columns) and ``labels`` (doc_id, toxic). Every stage but the last returns a subset of its input
rows, unchanged. All stages accept duplicate ids and null texts; empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tieout.llm import language, packing, simhash, toxicity
from tieout.llm.digest_index import DigestIndex
from tieout.session import build_session
from tieout.sources.filesystem import check_no_path_overlap
from tieout.sources.scratch import (
    make_rolling_stage,
    make_scratch_folder,
    short_lived_scratch,
)
from tieout.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters, or for which no language is more likely than all others.

    Also drop texts that score far below the training examples of their predicted language.
    The model is trained on ``lang``; if no row has a label, all texts with a letter are kept.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic by a model trained on ``labels``; keep all if it is empty."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex(spark, make_scratch_folder(spark, "index")).drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of texts within SimHash distance 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, checksum and packed position."""
    return packing.pack_pieces(packing.tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_stage(spark, "corpus")
    for _, stage in STAGES:
        with short_lived_scratch(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables and write one row for each packed sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="where to write the sequences; earlier ones are replaced"
    )
    args, spark = parser.parse_args(), build_session()
    check_no_path_overlap(spark, args.output, [args.folder])
    write_table(packing.assemble_sequences(run(spark, args.folder)), args.output)


if __name__ == "__main__":
    main()
