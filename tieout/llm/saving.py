"""Model persistence, so that later batches are scored with the same model as the first.

Models are stored as plain JSON and Parquet in a versioned store. Saving overwrites atomically.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tieout.llm.class_ngrams import ClassModel, Lexicon
from tieout.llm.html_text import Split
from tieout.llm.language import LanguageModel
from tieout.llm.string_kernel import SubsequenceKernel
from tieout.llm.toxicity import ToxicityModel
from tieout.llm.vocabulary import PieceVocabulary
from tieout.sources.store import VersionedStore

Model = ClassModel | LanguageModel | ToxicityModel | Split | bool


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model returned by one of the ``fit`` functions to ``path``."""
    with VersionedStore(spark, str(path)).commit() as transaction:
        match model:
            case LanguageModel(_, languages, priors, table, rates):
                serialized = ["languages", languages, priors.tolist(), table.tolist()]
                serialized += [] if rates is None else [rates.tolist()]
            case ToxicityModel(kernel, weights, bias, slopes, intercept):
                svm_params = [kernel.landmarks, kernel.degree, weights.tolist(), bias]
                serialized = ["toxicity", *svm_params, slopes, intercept]
            case ClassModel(counts, tokens, types, lexicon):
                transaction.write("counts", counts)
                lexicon_data = [lexicon.words.tolist(), lexicon.counts.tolist()]
                tables = model.class_of, model.class_bigrams, model.class_types
                serialized = [
                    "classes",
                    tokens,
                    types,
                    *lexicon_data,
                    lexicon.clustered,
                    lexicon.pools,
                ]
                serialized += [table.tolist() for table in tables]
            case Split() | bool():
                serialized = ["blocks", model]
            case _:
                raise TypeError(f"not a model: {type(model).__name__}")
        transaction.notes["model"] = serialized


def load_model(
    spark: SparkSession, path: str, vocabulary: PieceVocabulary | None = None
) -> Model:
    """Load the latest model at ``path``. A language model needs its training ``vocabulary``."""
    store = VersionedStore(spark, str(path))
    match store.notes().get("model"):
        case ["languages", languages, *tables]:
            return LanguageModel(
                vocabulary or PieceVocabulary(), languages, *map(np.array, tables)
            )
        case ["toxicity", landmarks, degree, weights, bias, slopes, intercept]:
            kernel = SubsequenceKernel(landmarks, degree)
            return ToxicityModel(
                kernel, np.array(weights), bias, tuple(slopes), intercept
            )
        case ["classes", tokens, types, words, counts, clustered, pools, *tables]:
            lexicon = Lexicon(
                pa.array(words, pa.string()), np.int64(counts), clustered, pools
            )
            return ClassModel(
                store.read("counts"), tokens, types, lexicon, *map(np.array, tables)
            )
        case ["blocks", tree]:
            return _deserialize_tree(tree)
    raise LookupError(f"{path} holds no model")


def _deserialize_tree(saved: list | bool) -> Split | bool:
    return (
        saved
        if isinstance(saved, bool)
        else Split(*saved[:2], *map(_deserialize_tree, saved[2:]))
    )
