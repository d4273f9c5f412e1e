"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The similarity of two sentences is the sum of the kernel over their word pairs. The Nystroem method
approximates that kernel with a few hundred landmark words, so the SVM is linear in the landmark
similarities and a sentence's margin is a sum over its words.

Labelled texts may be single sentences or whole documents. Every sentence of a clean text is clean,
and the highest-scoring sentences of a toxic text are assumed to be toxic (Andrews et al., "Support
Vector Machines for Multiple-Instance Learning").
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    asc,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    log,
    log1p,
    row_number,
    xxhash64,
)

from tieout.functions.columns import column
from tieout.llm import batches
from tieout.llm.linear import fit_linear, logistic, squared_hinge
from tieout.llm.rows import sample_per_label, clean_text_column
from tieout.llm.string_kernel import SubsequenceKernel
from tieout.sources.scratch import short_lived_scratch, stage

THRESHOLD = 0.3
TEXTS_PER_LABEL = 2500
_MAX_SENTENCE_WORDS = 16
_MAX_WORD_BYTES = 64
_KERNEL_BYTES = 1 << 12
_CANDIDATES_PER_TEXT = 4
_SENTENCES_PER_TEXT = {False: 2, True: 4}
# SVM margin violation cost (C), keyed by the number of toxic sentences: small training sets need a
# closer fit than large ones. Obfuscated copies get a fraction of this cost.
_SVM_COSTS = {200: 30.0, 800: 3.0}
_OBFUSCATED_FRACTION = 0.1
_CALIBRATION_COST = 3.0

WordScores = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with one weight per landmark, plus the logistic calibration of its margins."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float = 0.0
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        # Unlike matmul, einsum rounds a word's sum the same way regardless of batching.
        return np.einsum(
            "wl,l->w",
            self.kernel(_normalize_words(words)),
            self.weights.astype(np.float32),
        )


def fit_toxicity(
    examples: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    texts_per_label: int = TEXTS_PER_LABEL,
    landmarks: int = 512,
    passes: int = 2,
    toxic_share: float | None = None,
) -> ToxicityModel:
    """Train a toxicity model on at most ``texts_per_label`` distinct, untruncated texts per label.

    Each of the ``passes`` selects the highest-scoring sentences under the current model and
    retrains the SVM. Scores are calibrated to the class prior ``toxic_share``, which defaults to
    the toxic fraction of all examples. Rows with a null label are ignored. If either label is
    missing, or no word is more frequent in toxic texts, the model predicts the prior for every
    text (0 if there are no examples).
    """
    labelled = examples.select(
        column(label_column).cast("boolean").alias("label"),
        clean_text_column(text_column).alias("text"),
    )
    with short_lived_scratch(examples.sparkSession):
        sample, label_counts = sample_per_label(labelled, texts_per_label)
        prior = toxic_share or label_counts.get(True, 0) / max(
            1, sum(label_counts.values())
        )
        kernel, initial_scorer = (
            _select_landmarks(sample, landmarks)
            if len(label_counts) == 2
            else (None, None)
        )
        if kernel is None:
            odds = max(prior, 1e-300) / max(1 - prior, 1e-300)
            return ToxicityModel(
                SubsequenceKernel([]), np.zeros(0), intercept=math.log(odds)
            )
        model = _train_svm(sample, kernel, initial_scorer, passes)
        return _calibrate_model(model, sample, prior)


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    texts_per_label: int = TEXTS_PER_LABEL,
    **options: int,
) -> ToxicityModel:
    """Run :func:`fit_toxicity` with labels from a separate table, without shuffling any texts.

    Up to ``2 * texts_per_label`` ids per label are sampled by hash, and only those are broadcast
    to look up their texts. Labels with no matching id in ``docs`` are ignored.
    """
    join_key = column(id_column).alias("id")
    label = column(label_column).cast("boolean").alias("toxic")
    texts = docs.select(join_key, column(text_column).alias("text"))
    with short_lived_scratch(docs.sparkSession):
        matched_labels = stage(
            labels.select(join_key, label).dropna().join(texts, "id", "left_semi"),
            "labels",
        )
        toxic_ids, clean_ids = (
            matched_labels.filter(condition)
            .orderBy(xxhash64("id"))
            .limit(2 * texts_per_label)
            for condition in ("toxic", "NOT toxic")
        )
        examples = stage(
            texts.join(broadcast(toxic_ids.union(clean_ids)), "id"), "examples"
        )
        (prior,) = matched_labels.agg(avg(col("toxic").cast("int"))).first()
        return fit_toxicity(
            examples, texts_per_label=texts_per_label, toxic_share=prior, **options
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic.

    All sentences are scored, and the two most toxic determine the result regardless of text
    length. Punctuation within a word is removed and space-separated letters are joined. Null and
    empty texts score the same as a text with no toxic words. All rows are preserved, identical
    texts get identical scores, and an existing ``score`` column is overwritten.
    """
    return docs.withColumn(
        "score", _toxicity_probability(clean_text_column(text_column), model)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return, unchanged, the rows whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.filter(
        _toxicity_probability(clean_text_column(text_column), model) < threshold
    )


class _Sentences(NamedTuple):
    """A flat array of words with the offsets of its sentence and text boundaries."""

    words: pa.Array
    bounds: np.ndarray
    text_bounds: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split on newlines and sentence-ending punctuation, chunking overlong sentences and words."""
    tokens, text_offsets = batches.split_words(
        pc.replace_substring(pc.ascii_lower(texts), "\n", ". ")
    )
    tokens, text_offsets = batches.split_long_words(
        tokens, text_offsets, _MAX_WORD_BYTES
    )
    data, byte_offsets = batches.flatten_to_bytes(tokens)
    is_sentence_start = np.concatenate(
        [[True], np.isin(data[byte_offsets[1:] - 1], list(b".!?"))]
    )
    is_word_byte = np.array([code > 127 or chr(code).isalnum() for code in range(256)])[
        data
    ]
    data = data[is_word_byte]
    byte_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(~is_word_byte), byte_offsets
    )

    lengths = pc.utf8_length(
        batches.from_bytes(data, byte_offsets).view(pa.large_string())
    ).to_numpy()
    is_single_char = np.pad(lengths == 1, 1)
    is_char_pair = is_single_char[:-1] & is_single_char[1:]
    is_char_pair[text_offsets] = False
    should_merge = is_char_pair & (np.roll(is_char_pair, 1) | np.roll(is_char_pair, -1))
    word_offsets = np.flatnonzero(~should_merge)
    is_sentence_start[text_offsets] = True
    positions = batches.get_local_indices(
        np.flatnonzero(is_sentence_start[word_offsets])
    )
    sentence_offsets = np.append(
        np.flatnonzero(positions % _MAX_SENTENCE_WORDS == 0), len(positions)
    )
    words = batches.from_bytes(data, byte_offsets[word_offsets]).view(pa.large_string())
    return _Sentences(
        words, sentence_offsets, np.searchsorted(word_offsets, text_offsets)
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip Unicode punctuation, symbols, separators and format characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[\pP\pS\pZ\p{Cf}]", "")


def _top_sentences(
    tokenized: _Sentences, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the index, text index, 0-based rank and summed score of each text's top k sentences."""
    sentence_scores = np.add.reduceat(scores.astype(float), tokenized.bounds[:-1])
    text_offsets = np.searchsorted(tokenized.bounds, tokenized.text_bounds)
    text_idx = batches.get_parent_indices(text_offsets)
    rank = batches.get_local_indices(text_offsets)
    top_idx = np.lexsort([-sentence_scores, text_idx])[rank < k]
    return top_idx, text_idx[top_idx], rank[rank < k], sentence_scores[top_idx]


def _memoize_scores(scorer: WordScores) -> WordScores:
    cache = batches.WordCache(lambda words: pa.array(scorer(words)), _KERNEL_BYTES)
    return lambda words: cache(words).to_numpy()


def _top_margins(text: Column, model: ToxicityModel) -> Column:
    """Return the two highest sentence margins, squashed with tanh so that neither dominates."""

    @arrow_udf("highest double, second double")
    def top_margins_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_scorer = _memoize_scores(model.word_scores)

        def compute_margins(texts: pa.Array) -> pa.Array:
            tokenized = _split_sentences(texts)
            top_scores = np.zeros((2, len(texts)))
            _, text_idx, rank, scores = _top_sentences(
                tokenized, cached_scorer(tokenized.words), 2
            )
            top_scores[rank, text_idx] = scores
            margins = np.tanh((top_scores + model.bias) / 2)
            return pa.StructArray.from_arrays(list(margins), ["highest", "second"])

        for texts in text_batches:
            yield batches.map_slices(compute_margins, texts)

    return top_margins_udf(text)


def _toxicity_probability(text: Column, model: ToxicityModel) -> Column:
    margins, (highest_slope, second_slope) = _top_margins(text, model), model.slopes
    logit = (
        model.intercept
        + highest_slope * margins["highest"]
        + second_slope * margins["second"]
    )
    return 1 / (1 + exp(-logit))


def _select_landmarks(
    sample: DataFrame, num_landmarks: int
) -> tuple[SubsequenceKernel | None, WordScores | None]:
    """Select landmark words and return their kernel with an initial word scoring function.

    Three quarters of the landmarks are words that discriminate toxic texts from clean ones. Each
    text contributes only a few candidates, so the many rare words of a heavily duplicated text
    cannot dominate. The rest are hard negatives: the most similar clean words, which the SVM must
    learn to distinguish from the toxic ones.
    """

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        def tokenize_chunk(chunk: pa.Array) -> pa.Array:
            words, _, text_offsets = _split_sentences(chunk)
            encoded = words.dictionary_encode()
            normalized = (
                _normalize_words(encoded.dictionary)
                .cast(pa.string())
                .take(encoded.indices)
            )
            return pa.ListArray.from_arrays(text_offsets.astype(np.int32), normalized)

        return batches.map_slices(tokenize_chunk, texts)

    word = explode(array_distinct(tokenize("text"))).alias("word")
    occurrences = stage(
        sample.select("label", xxhash64("text").alias("text"), word), "uses"
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    num_toxic = count_if("label")
    num_clean = count_if(~col("label"))
    lift = log(
        (num_toxic / label_counts.get(True, 1))
        / ((num_clean + 0.5) / (label_counts.get(False, 0) + 0.5))
    )
    by_word = occurrences.filter(col("word") != "").groupBy("word")
    importance = (log1p(num_toxic) * lift * num_toxic / (num_toxic + num_clean)).alias(
        "telling"
    )
    word_stats = stage(by_word.agg(importance, num_clean.alias("clean")), "words")
    sort_order = [desc("telling"), asc("word")]
    candidates = (
        occurrences.filter("label")
        .join(word_stats.filter("telling > 0"), "word")
        .withColumn(
            "place", row_number().over(Window.partitionBy("text").orderBy(*sort_order))
        )
        .filter(col("place") <= _CANDIDATES_PER_TEXT)
    )
    ranked = candidates.select("word", "telling").distinct().orderBy(*sort_order)
    toxic_words = dict(ranked.limit(num_landmarks - num_landmarks // 4).collect())
    if not toxic_words:
        return None, None
    toxic_kernel = SubsequenceKernel(list(toxic_words))
    weights = np.float32(list(toxic_words.values()))

    def score_words(words: pa.Array) -> np.ndarray:
        similarities = toxic_kernel(_normalize_words(words))
        return (similarities * similarities * similarities * weights).max(axis=1)

    @arrow_udf("float")
    def max_similarity(words: pa.Array) -> pa.Array:
        return batches.map_slices(
            lambda chunk: pa.array(toxic_kernel(chunk).max(axis=1)),
            words,
            _KERNEL_BYTES,
        )

    hard_negatives = (
        word_stats.filter((col("clean") > 0) & ~col("word").isin(list(toxic_words)))
        .select("word", (max_similarity("word") * log1p("clean")).alias("risk"))
        .orderBy(desc("risk"), "word")
        .limit(num_landmarks - len(toxic_words))
    )
    return (
        SubsequenceKernel(
            [*toxic_words, *[row.word for row in hard_negatives.collect()]]
        ),
        score_words,
    )


def _train_svm(
    sample: DataFrame, kernel: SubsequenceKernel, scorer: WordScores, passes: int
) -> ToxicityModel:
    """Alternate between labelling sentences and fitting the SVM to their Nystroem features."""
    eigvals, eigvecs = np.linalg.eigh(kernel(pa.array(kernel.landmarks)).astype(float))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    hard_negatives = np.zeros((0, whitening.shape[1]), np.float32)
    for _ in range(max(1, passes)):
        similarities, is_toxic, is_obfuscated = _label_sentences(sample, kernel, scorer)
        features = np.vstack([similarities @ whitening, hard_negatives])
        is_toxic = np.pad(is_toxic, (0, len(hard_negatives)))
        cost = np.interp(
            is_obfuscated.sum(), list(_SVM_COSTS), list(_SVM_COSTS.values())
        )
        costs = cost * np.where(
            np.pad(is_obfuscated, (0, len(hard_negatives))), _OBFUSCATED_FRACTION, 1
        )
        weights, bias = fit_linear(features, is_toxic, costs, squared_hinge)
        hard_negatives = features[
            ~is_toxic & (features @ weights.astype(np.float32) + bias > -1)
        ]
        model = ToxicityModel(kernel, whitening @ weights, bias)
        scorer = model.word_scores
    return model


def _label_sentences(
    sample: DataFrame, kernel: SubsequenceKernel, scorer: WordScores
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return landmark similarities, labels and obfuscation flags for each text's top sentences.

    A toxic text contributes only its top sentence and those with more than half its score. Each
    is augmented with a copy that has an extra character in every word, so that the SVM learns to
    handle this kind of obfuscation.
    """

    def generate_examples(
        sentences: pa.ListArray, is_toxic: bool
    ) -> Iterator[pa.RecordBatch]:
        words = _normalize_words(sentences.flatten())
        starts = batches.sizes_to_offsets(sentences.value_lengths().to_numpy())[:-1]
        yield _to_example_batch(
            np.add.reduceat(kernel(words), starts), is_toxic, disguised=False
        )
        if is_toxic:
            midpoints = [(word, len(word) // 2) for word in words.to_pylist()]
            obfuscated = pa.array(
                [f"{word[:mid]}*{word[mid:]}" for word, mid in midpoints], pa.string()
            )
            yield _to_example_batch(
                np.add.reduceat(kernel(obfuscated), starts), is_toxic, disguised=True
            )

    def featurize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_scorer = _memoize_scores(scorer)
        for batch in record_batches:
            for is_toxic, k in _SENTENCES_PER_TEXT.items():
                for texts in batches.slices(
                    batch["text"].filter(pc.equal(batch["label"], is_toxic))
                ):
                    tokenized = _split_sentences(texts)
                    top_idx, _, rank, scores = _top_sentences(
                        tokenized, cached_scorer(tokenized.words), k
                    )
                    max_scores = scores[np.arange(len(rank)) - rank]
                    top_idx = (
                        top_idx[(rank == 0) | (2 * scores > max_scores)]
                        if is_toxic
                        else top_idx
                    )
                    sentences = pa.ListArray.from_arrays(
                        tokenized.bounds.astype(np.int32), tokenized.words
                    )
                    for chunk in batches.slices(
                        sentences.take(top_idx), _KERNEL_BYTES // 4
                    ):
                        yield from generate_examples(chunk, is_toxic)

    schema = "similarities binary, toxic boolean, disguised boolean"
    examples = (
        sample.mapInArrow(featurize_partition, schema).toArrow().sort_by("similarities")
    )
    data, _ = batches.flatten_to_bytes(examples["similarities"].combine_chunks())
    similarities = (
        data.view(np.float16).reshape(-1, len(kernel.landmarks)).astype(np.float32)
    )
    return similarities, examples["toxic"].to_numpy(), examples["disguised"].to_numpy()


def _to_example_batch(
    similarities: np.ndarray, is_toxic: bool, disguised: bool
) -> pa.RecordBatch:
    rows = pa.array(
        [row.tobytes() for row in similarities.astype(np.float16)], pa.binary()
    )
    arrays = [rows, np.full(len(rows), is_toxic), np.full(len(rows), disguised)]
    return pa.record_batch(arrays, ["similarities", "toxic", "disguised"])


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, prior: float
) -> ToxicityModel:
    """Fit a logistic mapping from margins to probabilities, reweighting the sample to ``prior``."""
    scored = sample.select(
        "label", _top_margins(col("text"), model).alias("evidence")
    ).toArrow()
    is_toxic = scored["label"].to_numpy()
    margins = np.column_stack(
        [field.to_numpy() for field in scored["evidence"].flatten()]
    )
    costs = np.where(
        is_toxic,
        prior / max(1, is_toxic.sum()),
        (1 - prior) / max(1, (~is_toxic).sum()),
    )
    costs *= _CALIBRATION_COST * len(is_toxic)
    slopes, intercept = fit_linear(margins, is_toxic, costs, logistic)
    return replace(model, slopes=tuple(slopes.tolist()), intercept=intercept)
