"""Language identification using unigram models that marginalise over all segmentations of a text.

Each language has its own piece probabilities over a shared, fixed vocabulary. The likelihood of
a word is the product of its piece probabilities, summed over all segmentations with the forward
algorithm. The probabilities are learned by expectation maximisation (EM).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, struct

from tieout.functions.columns import column
from tieout.llm import batches
from tieout.llm.rows import sample_per_label, clean_text_column, with_struct_fields
from tieout.llm.vocabulary import PieceVocabulary
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import short_lived_scratch, stage

UNDETERMINED = "und"
_LATTICE_BYTES = 1 << 16
_WORD_BYTES = 512
# Probability mass that each language distributes uniformly over the vocabulary.
_UNIFORM_SMOOTHING_WEIGHT = 0.01
# Fraction of examples excluded from a language's likelihood range as possibly noisy or mislabelled.
_OUTLIER_QUANTILE = 0.05
# A text is out of distribution if its negative log likelihood exceeds this multiple of the
# range's limit, plus an allowance for a few unseen pieces.
_FOREIGN_FACTOR, _SPARE_NATS = 1.5, 45


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has a row per piece and, like ``log_priors``, a column per language.
    ``least_rates`` holds each language's lower bound on log likelihood per byte from training.
    """

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    least_rates: np.ndarray | None = None


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    vocabulary: PieceVocabulary | None = None,
    texts_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` distinct, untruncated texts per language.

    Priors are computed from all rows, not just the sample. Rows with a null language are ignored;
    if no rows remain, the model has no languages.
    """
    vocabulary = vocabulary or PieceVocabulary()
    examples = docs.select(
        column(language_column).cast("string").alias("label"),
        clean_text_column(text_column).alias("text"),
    )
    with short_lived_scratch(docs.sparkSession):
        sample_df, label_counts = sample_per_label(examples, texts_per_language)
        languages = list(label_counts)
        row_counts = np.array(list(label_counts.values()), float)
        log_probs = np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary)))
        if languages:
            word_counts_df = stage(_count_words(sample_df, languages), "words")
            for _ in range(iterations):
                log_probs = _reestimate(word_counts_df, vocabulary, log_probs)
        model = LanguageModel(
            vocabulary, languages, np.log(row_counts / row_counts.sum()), log_probs
        )
        return (
            replace(model, least_rates=_compute_min_likelihood_rates(sample_df, model))
            if languages
            else model
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its posterior probability, ``score``.

    Texts are never truncated; unbroken runs of letters are split into words every 512 bytes.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with either name are replaced.
    """
    return with_struct_fields(
        docs, _predict_language(clean_text_column(text_column), model)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    *,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns to one of ``languages`` (default: any).

    Rows are returned unchanged. The posterior only compares trained languages, so texts whose log
    likelihood per byte is far below their language's training range, such as gibberish, are also
    dropped. This check only applies to languages with at least 20 examples.
    If no languages are requested and the model has none, only texts without letters are dropped.
    """
    if not languages and not model.languages:
        return docs.filter(clean_text_column(text_column).rlike(r"\pL"))
    prediction = _predict_language(
        clean_text_column(text_column), model, familiar="boolean"
    )
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    is_match = prediction["lang_pred"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    return docs.filter(is_match & prediction["familiar"])


def log_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log likelihood per word and language, marginalised over all segmentations."""
    lattice = _Lattice(words, model.vocabulary)
    return lattice.forward(model.log_probabilities[lattice.piece])[
        lattice.bounds[1:] - 1
    ]


def _compute_min_likelihood_rates(
    sample_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Return the outlier quantile of log likelihood per byte for each language.

    Languages with too few examples to estimate the quantile get ``-inf``.
    """
    repartitioned_df = sample_df.repartition(
        get_shuffle_partitions(sample_df.sparkSession)
    )
    scored_df = with_struct_fields(
        repartitioned_df, _predict_language(col("text"), model, rate="double")
    )
    lower_quantile = expr(
        f"percentile_disc({_OUTLIER_QUANTILE}) WITHIN GROUP (ORDER BY rate)"
    )
    quantiles_df = scored_df.groupBy("lang_pred").agg(
        lower_quantile, count("*").alias("texts")
    )
    min_rates = dict(
        quantiles_df.filter(col("texts") * _OUTLIER_QUANTILE >= 1)
        .drop("texts")
        .collect()
    )
    return np.array([min_rates.get(name, -np.inf) for name in model.languages])


def _predict_language(
    text: Column, model: LanguageModel, **extra_fields: str
) -> Column:
    """Return a struct of ``lang_pred`` and ``score``.

    To include ``rate`` or ``familiar``, pass its SQL type in ``extra_fields``.
    """
    field_types = {"lang_pred": "string", "score": "double", **extra_fields}
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    labels = np.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    min_rates = (
        np.full(num_languages, -np.inf)
        if model.least_rates is None
        else model.least_rates
    )

    def score_words(words: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            log_likelihoods(words, model).ravel(), num_languages
        )

    @arrow_udf(", ".join(map(" ".join, field_types.items())))
    def predict_batches(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_cache = batches.WordCache(score_words, _LATTICE_BYTES)

        def predict(texts: pa.Array) -> pa.Array:
            words, offsets = _words(texts)
            encoded = words.dictionary_encode()
            text_idx = batches.get_parent_indices(offsets)
            scores = (
                score_cache(encoded.dictionary)
                .flatten()
                .to_numpy()
                .reshape(-1, num_languages)
            )
            word_idx = encoded.indices.to_numpy()
            totals = [
                np.bincount(text_idx, lang_scores[word_idx], len(texts))
                for lang_scores in scores.T
            ]
            log_joint = np.transpose(totals) + model.log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted = labels[np.where(has_letters, log_joint.argmax(axis=1), -1)]
            num_bytes = np.diff(
                batches.sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)[
                    offsets
                ]
            )
            num_bytes = np.maximum(num_bytes, 1)
            lang_idx = log_joint.argmax(axis=1)
            # Use each word's best language, so a mix of trained languages stays in distribution.
            rate = (
                np.bincount(text_idx, scores.max(axis=1)[word_idx], len(texts))
                / num_bytes
            )
            in_distribution = (
                rate >= _FOREIGN_FACTOR * min_rates[lang_idx] - _SPARE_NATS / num_bytes
            )
            fields = dict(
                lang_pred=predicted,
                score=posterior * has_letters,
                rate=rate,
                familiar=in_distribution,
            )
            return pa.StructArray.from_arrays(
                [fields[name] for name in field_types], list(field_types)
            )

        for texts in batch_iter:
            yield batches.map_slices(predict, texts)

    return predict_batches(text)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, treating language-neutral ASCII digits and punctuation as delimiters."""
    data, offsets = batches.flatten_to_bytes(texts)
    byte_map = bytes(
        code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
    ).lower()
    normalised = batches.from_bytes(
        np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets
    )
    words, word_offsets = batches.split_words(normalised.view(pa.large_string()))
    return batches.split_long_words(words, word_offsets, _WORD_BYTES)


class _Lattice:
    """A segmentation lattice over lower-cased words, each prefixed with a space.

    Log sums are stored per byte; index -1 is a sentinel for an empty prefix or suffix.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        prefixed = pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
        data, self.bounds = batches.flatten_to_bytes(prefixed)
        self.first, self.last, self.piece = vocabulary.matches(data, self.bounds)
        self.word = batches.get_parent_indices(self.bounds)[self.first]
        self._start, self._stop = self.bounds[self.word], self.bounds[self.word + 1]
        self.before = np.where(self.first > self._start, self.first - 1, -1)
        self.after = np.where(self.last + 1 < self._stop, self.last + 1, -1)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all segmentations of the word prefix ending at each byte."""
        return self._sweep(self.before, self.last, self.last - self._start, weights)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all segmentations of the word suffix starting at each byte."""
        return self._sweep(self.after, self.first, self._stop - self.first, weights)

    def _sweep(self, source, target, depth, weights) -> np.ndarray:
        """Advance all words one byte at a time, summing over the edges that reach that byte."""
        order = np.argsort(depth * self.bounds[-1] + target)
        source = source[order]
        target = target[order]
        weights = weights[order]
        depth_offsets = [*batches.find_run_starts(depth[order]).tolist(), len(order)]
        log_sums = np.zeros((self.bounds[-1] + 1, *weights.shape[1:]))
        for start, stop in zip(depth_offsets, depth_offsets[1:]):
            group_starts = batches.find_run_starts(target[start:stop])
            path_scores = log_sums[source[start:stop]] + weights[start:stop]
            log_sums[target[start + group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_sums


def _count_words(sample_df: DataFrame, languages: list[str]) -> DataFrame:
    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for lang_idx, name in enumerate(languages):
                for texts in batches.slices(
                    batch["text"].filter(pc.equal(batch["label"], name))
                ):
                    words, counts = (
                        _words(texts)[0].cast(pa.string()).value_counts().flatten()
                    )
                    lang_ids = np.full(len(words), lang_idx, np.int32)
                    yield pa.record_batch(
                        [lang_ids, words, counts], ["language", "word", "times"]
                    )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "language int, word string, times long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("times").alias("times")
    )


def _reestimate(
    word_counts_df: DataFrame, vocabulary: PieceVocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, re-estimating log probabilities from expected piece counts."""

    def compute_expected_counts(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probs)
        for batch in batch_iter:
            lattice = _Lattice(batch["word"], vocabulary)
            indices = lattice.piece, batch["language"].to_numpy()[lattice.word]
            log_alpha = lattice.forward(log_probs[indices])
            log_beta = lattice.backward(log_probs[indices])
            log_joint = (
                log_alpha[lattice.before] + log_probs[indices] + log_beta[lattice.after]
            )
            posterior = np.exp(log_joint - log_beta[lattice.bounds[lattice.word]])
            np.add.at(
                counts, indices, posterior * batch["times"].to_numpy()[lattice.word]
            )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_idx, counts.flat[nonzero_idx]], ["cell", "expected"]
        )

    expected_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, expected double"
    )
    flat_idx, sums = expected_df.groupBy("cell").sum("expected").toArrow().columns
    counts = np.zeros_like(log_probs)
    # Round away floating-point differences caused by the order in which task results are summed.
    counts.flat[flat_idx.to_numpy()] = sums.to_numpy().round(6)
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log(
        (1 - _UNIFORM_SMOOTHING_WEIGHT) * probs
        + _UNIFORM_SMOOTHING_WEIGHT / len(log_probs)
    )
