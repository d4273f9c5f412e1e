"""Text scoring with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Texts are split on ASCII
whitespace, with A-Z lowercased, and terminated with one end token.

Emission probabilities use the count of every training word, stored in a table that stays in Spark.
Words seen at least five times are clustered individually by context. Rarer words are pooled by
suffix and clustered per pool, which also gives out-of-vocabulary words a class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tieout.functions.columns import column, total
from tieout.llm import batches
from tieout.llm.exchange import cluster_units, count_neighbours
from tieout.llm.rows import clean_text_column
from tieout.sources.scratch import short_lived_scratch, stage

_END_TOKEN = ""
_SUFFIX_BYTES = 3
_MIN_WORD_COUNT = 5
_SCORE_FIELDS = ("n_tokens", "n_known", "unigram_score", "score", "rare")
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, their counts and the suffix pool settings, sent to every task."""

    words: pa.Array
    counts: np.ndarray
    clustered: int
    pools: int

    @property
    def units(self) -> int:
        """The number of clustering units: the end token, clustered words and suffix pools."""
        return 1 + self.clustered + self.pools

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count. The count is 0 for words outside the lexicon."""
        encoded = words.dictionary_encode()
        rank = (
            pc.index_in(encoded.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        data, offsets = batches.flatten_to_bytes(encoded.dictionary)
        suffix = np.zeros(len(rank), np.int64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffix = suffix << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        unit_ids = 1 + np.where(
            rank < self.clustered, rank, self.clustered + suffix % self.pools
        )
        indices = encoded.indices.to_numpy()
        return unit_ids[indices], np.append(self.counts, 0)[rank][indices]

    def sequence(self, texts: pa.Array) -> np.ndarray:
        """Return the unit ids of all tokens in ``texts``, in order."""
        words, offsets = _words(texts)
        return np.insert(self.look_up(words)[0], offsets[1:], 0)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``counts`` has ``word`` and ``times`` for all ``types`` distinct tokens."""

    counts: DataFrame
    tokens: int
    types: int
    lexicon: Lexicon
    class_of: np.ndarray
    class_bigrams: np.ndarray
    class_types: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return log10(token probability / (token count + 1)) per (previous class, class) pair.

        Transitions use Witten-Bell smoothing towards the class frequencies. Emissions use add-one
        smoothing over the words of the class plus one unseen word.
        """
        class_counts = self.class_bigrams.sum(axis=1)
        n_successors = np.maximum(
            (self.class_bigrams > 0).sum(axis=1, keepdims=True), 1
        )
        smoothed = (
            self.class_bigrams
            + n_successors * (class_counts + 1) / (class_counts + 1).sum()
        )
        transitions = smoothed / (class_counts[:, None] + n_successors)
        return np.log10(transitions / (class_counts + self.class_types + 1))


def fit_class_model(
    docs: DataFrame,
    text_column: str = "text",
    *,
    classes: int = 48,
    clustered_words: int | None = None,
    pools: int = 2039,
    passes: int = 6,
    lexicon_words: int = 250_000,
) -> ClassModel:
    """Count all words and bigrams in the full texts, and cluster the words into ``classes``.

    Words seen at least five times are clustered individually, up to ``clustered_words`` if set. The
    rest are hashed by suffix into ``pools`` buckets, ideally a prime number. Every task holds the
    clustered words, plus others up to a total of ``lexicon_words``, which affects only shuffle
    size. Null texts are treated as empty and duplicate rows are each counted. Empty input gives a
    model in which every token is out of vocabulary.
    """
    if classes < 2 or pools < 1 or lexicon_words < (clustered_words or 0):
        raise ValueError(
            "needs two classes, a pool, and a lexicon that holds the clustered words"
        )
    texts = docs.select(clean_text_column(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, times long")
    counts = stage(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times")), "counts"
    )
    n_tokens, vocab_size = counts.agg(total("times"), count("*")).first()
    word_counts = counts.filter(col("word") != _END_TOKEN)
    lexicon = _build_lexicon(word_counts, lexicon_words, clustered_words, pools)

    @arrow_udf("long")
    def get_unit_ids(words: pa.Array) -> pa.Array:
        return pa.array(clustered_lexicon.look_up(words)[0])

    top_n = lexicon.clustered
    clustered_lexicon = Lexicon(
        lexicon.words.take(np.arange(top_n)), lexicon.counts[:top_n], top_n, pools
    )
    with short_lived_scratch(docs.sparkSession):
        neighbours = count_neighbours(
            texts, clustered_lexicon.sequence, lexicon.units, n_tokens
        )
        labels, bigrams = cluster_units(
            stage(neighbours, "bigrams"), lexicon.units, classes, passes
        )
    types_per_unit = (
        word_counts.select(get_unit_ids("word").alias("unit")).groupBy("unit").count()
    )
    unit_ids, type_counts = types_per_unit.toArrow().columns
    class_types = np.bincount(
        labels[unit_ids.to_numpy()], type_counts.to_numpy(), classes
    )
    return ClassModel(
        counts, n_tokens, vocab_size, lexicon, labels, bigrams, class_types
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document with ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text, and ``unigram_score`` is the same under an
    add-one unigram baseline. ``n_known`` counts the tokens seen in training.

    A null or empty text is a single end token. Each input row produces one output row, even with
    null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    lexicon = model.lexicon
    labels = model.class_of
    log_steps = model.log_steps()
    end_count = model.class_bigrams[0].sum()
    log_total = np.log10(model.tokens + model.types + 1)

    def score_slice(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        unit_ids, counts = lexicon.look_up(words)
        rare_offsets = batches.sizes_to_offsets(counts == 0)[offsets].astype(np.int32)
        rare_words = pa.ListArray.from_arrays(rare_offsets, words.filter(counts == 0))
        classes = labels[np.insert(unit_ids, offsets[1:], 0)]
        counts = np.insert(counts, offsets[1:], end_count)
        log_counts = np.log10(counts + 1)
        class_scores = log_steps[np.roll(classes, 1), classes]
        starts = offsets[:-1] + np.arange(len(texts))
        terms = (
            (counts > 0).astype(np.int64),
            log_counts - log_total,
            log_counts + class_scores,
        )
        sums = [np.add.reduceat(term, starts) for term in terms]
        return pa.StructArray.from_arrays(
            [np.diff(offsets) + 1, *sums, rare_words], _SCORE_FIELDS
        )

    @arrow_udf(_SCORE_SCHEMA)
    def score_with_lexicon(texts: pa.Array) -> pa.Array:
        return batches.map_slices(score_slice, texts)

    scored = docs.select(
        column(id_column).alias("doc_id"),
        score_with_lexicon(clean_text_column(text_column)).alias("parts"),
    )
    row_id = monotonically_increasing_id().alias("row")
    scored = stage(scored.select(row_id, "doc_id", "parts.*"), "scores")
    # Words outside the lexicon were scored as unseen, so adjust using their training counts.
    adjustments = _compute_rare_word_adjustments(scored, model.counts)
    adjustment = coalesce("gain", lit(0.0))
    return scored.join(adjustments, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        (col("unigram_score") + adjustment).alias("unigram_score"),
        (col("score") + adjustment).alias("score"),
        F.pow(10, -(col("score") + adjustment) / col("n_tokens")).alias("perplexity"),
    )


def _compute_rare_word_adjustments(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-row score adjustments for training words outside the lexicon.

    Frequent words never reach this join, and Spark can split partitions skewed by any other word.
    """
    rare_words = scored.select("row", explode("rare").alias("word"))
    matches = rare_words.join(counts.hint("shuffle_hash"), "word").groupBy("row")
    return matches.agg(
        count("*").alias("found"), F.sum(log10(col("times") + 1)).alias("gain")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return batches.split_words(pc.ascii_lower(texts))


def _count_tokens(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        slice_counts = [
            _words(texts)[0].value_counts() for texts in batches.slices(batch["text"])
        ]
        table = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from pa.table(
            {"word": sums["values"], "times": sums["counts_sum"]}
        ).to_batches()
        yield pa.record_batch({"word": [_END_TOKEN], "times": [len(batch)]})


def _build_lexicon(
    words: DataFrame, max_size: int, clustered_words: int | None, pools: int
) -> Lexicon:
    """Collect the words to cluster, then fill up to ``max_size`` with words of at most 100 bytes."""
    words = words.filter(
        (col("times") >= _MIN_WORD_COUNT) | (octet_length("word") <= 100)
    )
    histogram = (
        words.groupBy("times").count().toArrow().sort_by([("times", "descending")])
    )
    counts = histogram["times"].to_numpy()
    vocab_sizes = np.cumsum(histogram["count"].to_numpy())
    within_limit = clustered_words is None or vocab_sizes <= clustered_words
    n_clustered = int(
        vocab_sizes[within_limit & (counts >= _MIN_WORD_COUNT)].max(initial=0)
    )
    min_count = int(
        counts[vocab_sizes <= max(max_size, n_clustered)].min(
            initial=np.iinfo(np.int64).max
        )
    )
    sort_keys = [("times", "descending"), ("word", "ascending")]
    top_words = words.filter(col("times") >= min_count).toArrow().sort_by(sort_keys)
    return Lexicon(
        top_words["word"].combine_chunks(),
        top_words["times"].to_numpy(),
        n_clustered,
        pools,
    )
