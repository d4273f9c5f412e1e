"""Record linkage between missed (old-only) and new documents, trained on logged renames.

Lines are blocked on many subsets of their fields, from all fields down to any three, so an edited
line still matches on its unchanged fields. Every old/new pair of lines in a block is a candidate.
Oversized blocks are first split by document-level keys: MinHash LSH bands and a fingerprint of the
document's lines. Sub-blocks that are still oversized are split by progressively longer bands. Those
that no band splits are cross-joined, so no sub-block is dropped because of its size.

LSH is probabilistic and can miss similar documents. However, two documents are always paired if
they differ by at most one added or removed line, and in one field of any of the remaining lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    left,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.functions.columns import all_of, column, columns, sum_of
from tieout.learning.traits import TraitModel, report_metrics, build_features
from tieout.operators.groups import AttachAggregates, apply_within_groups
from tieout.operators.hot_keys import find_hot_keys
from tieout.operators.joins import balanced_join, lookup, semi_join
from tieout.operators.pairing import IS_OLD, count_by_side, union_sides
from tieout.sources.scratch import stage
from tieout.sources.store import VersionedStore
from tieout.validation import check_columns

_HOLDOUT_MODULUS = 5
_REG_PARAM = 0.3
_MIN_BLOCK_FIELDS = 3
# A block with more new lines than this is split.
_MAX_BLOCK_SIZE = 6
_BANDS, _HASHES_PER_BAND = 3, 2
# Number of extra hashes in the key of an oversized sub-block at each refinement step.
_BAND_LENGTHS = [0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32]
# Number of 64-bit words in the Bloom filter over a document's oversized blocks.
_FILTER_WORDS = 3
_OLD_DOC_KEYS = ["scope", "old_ref"]
_LINK_KEYS = [*_OLD_DOC_KEYS, "new_ref"]


@dataclass(frozen=True)
class DocumentSnapshots:
    """Two snapshots of lines, compared on ``fields``. Documents are keyed by ``scope`` and ``ref``."""

    old: DataFrame
    new: DataFrame
    scope: str
    ref: str
    fields: Sequence[str]

    @cached_property
    def one_sided(self) -> DataFrame:
        """Documents present in only one snapshot, with their line count in ``lines``."""
        doc_keys = [self.scope, self.ref]
        check_columns(doc_keys, self.fields, self.old.columns, self.new.columns)
        counts_df = count_by_side(self.old, self.new, doc_keys).toDF(
            "scope", "ref", "olds", "news"
        )
        unmatched_df = counts_df.dropna().filter("olds = 0 OR news = 0")
        unmatched_df = unmatched_df.selectExpr(
            "scope", "ref", f"olds > 0 AS {IS_OLD}", "olds + news AS lines"
        )
        return stage(unmatched_df, "documents")

    def missed(self) -> DataFrame:
        """Return ``scope`` and ``old_ref`` for documents present only in the old snapshot."""
        return self.one_sided.filter(IS_OLD).selectExpr("scope", "ref AS old_ref")

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate ``old_ref``/``new_ref`` pairs per ``scope``, with their features in ``traits``."""
        field_matches = [
            expr(f"old.hashes[{i}] = new.hashes[{i}]") for i in range(len(self.fields))
        ]
        match_count = sum_of(
            coalesce(flag.cast("int"), lit(0)) for flag in field_matches
        )
        similarity = struct(
            match_count.alias("count"), array(*field_matches).alias("same")
        )
        pair_cols = [*_LINK_KEYS, "old_lines", "new_lines"]
        pair_stats_df = (
            self._nominations()
            .groupBy(
                "scope", "old.ref", "new.ref", "old.lines", "new.lines", "old_line"
            )
            .agg(F.max(similarity), F.min("crowd"))
            .toDF(*pair_cols, "line", "best", "crowd")
            .groupBy(*pair_cols)
            .agg(
                F.max("best").alias("best"),
                F.sum("best.count").alias("agreeing"),
                F.min("crowd").alias("crowd"),
            )
        )
        cell_count = len(self.fields) * greatest("old_lines", "new_lines")
        features = build_features(
            {
                **{name: col("best.same")[i] for i, name in enumerate(self.fields)},
                **_build_threshold_features(
                    "agreeing", col("best.count"), range(2, len(self.fields) + 1)
                ),
                **_build_threshold_features(
                    "coverage", col("agreeing") / cell_count, (0.2, 0.4, 0.6, 0.8)
                ),
                **_build_threshold_features("crowd", col("crowd"), (2, 4, 16)),
                "same_size": col("old_lines") == col("new_lines"),
            }
        )
        return stage(
            pair_stats_df.select(*_LINK_KEYS, features.alias("traits")), "candidates"
        )

    def _lines(self) -> DataFrame:
        """Return the distinct lines of missed and new documents, with per-field ``hashes``.

        New documents with identical lines are indistinguishable to a model, so they are
        deduplicated, keeping the lowest ``ref``.
        """
        hashes = [
            when(field.isNotNull(), xxhash64(field)) for field in columns(self.fields)
        ]
        lines_df = union_sides(
            self.old, self.new, [self.scope, self.ref, *self.fields]
        ).select(
            column(self.scope).alias("scope"),
            column(self.ref).alias("ref"),
            array(*hashes).alias("hashes"),
        )
        lines_df = lookup(
            lines_df, self.one_sided, ["scope", "ref"], "inner"
        ).distinct()
        content = col("hashes").cast("string")
        lines_df = stage(lines_df.withColumn("line", xxhash64("ref", content)), "lines")
        deduped_docs_df = (
            lines_df.groupBy("scope", "ref", IS_OLD, "lines")
            .agg(bit_xor(xxhash64(content)).alias("content"))
            .groupBy("scope", when(col(IS_OLD), col("ref")), "lines", "content")
            .agg(F.min("ref").alias("ref"))
        )
        return stage(semi_join(lines_df, deduped_docs_df, ["scope", "ref"]), "lines")

    def _nominations(self) -> DataFrame:
        """Return candidate ``old``/``new`` line pairs with their smallest block size (``crowd``)."""
        lines_df = self._lines()
        num_fields = len(self.fields)
        subset_sizes = sorted(
            {num_fields, max(num_fields - 1, 1), min(num_fields, _MIN_BLOCK_FIELDS)}
        )
        bits = [1 << i for i in range(num_fields)]
        field_masks = [
            sum(subset) for size in subset_sizes for subset in combinations(bits, size)
        ]
        # Keep rows narrow while exploding into blocks. Line details are joined back afterwards.
        block_pairs_df, oversized_df = _generate_line_candidates(
            _add_blocking_keys(lines_df, lit(field_masks), num_fields).drop("ref")
        )
        oversized_df = lookup(
            oversized_df, lines_df.select("scope", "line", "ref"), ["scope", "line"]
        )
        oversized_df = stage(oversized_df, "crowded")
        # A document only needs keys for field masks that put one of its lines in an oversized block.
        doc_masks_df = oversized_df.groupBy("scope", "ref").agg(
            collect_set("view").alias("views")
        )
        doc_lines_df = stage(
            lookup(lines_df, doc_masks_df, ["scope", "ref"], "inner"), "lines"
        )
        blocked_df = _add_blocking_keys(doc_lines_df, col("views"), num_fields)
        doc_keys = ["scope", "ref", "view"]
        doc_hashes_df = blocked_df.groupBy(*doc_keys).agg(
            _aggregate_document_keys().alias("marks")
        )
        subblocks_df = (
            lookup(oversized_df, doc_hashes_df, doc_keys)
            .withColumn("mark", explode("marks"))
            .select(
                IS_OLD, "scope", "ref", "line", xxhash64("block", "mark").alias("block")
            )
        )
        subblock_pairs_df, remaining_df = _generate_line_candidates(
            stage(subblocks_df, "parts")
        )
        near_exact_df = blocked_df.filter(bit_count("view") >= num_fields - 1)
        fingerprints_df = stage(_compute_fingerprints(near_exact_df), "fingerprints")
        member_cols = [IS_OLD, "scope", "ref", "block"]
        remaining_df = remaining_df.select(member_cols).union(
            fingerprints_df.select(member_cols)
        )
        doc_pairs_df = _find_pairs_within_one_line(fingerprints_df).unionByName(
            _pair_by_lsh_bands(remaining_df, doc_lines_df)
        )
        candidates_df = block_pairs_df.union(subblock_pairs_df).unionByName(
            _pair_lines_in_oversized_blocks(doc_pairs_df, oversized_df)
        )
        candidates_df = candidates_df.groupBy("scope", "old_line", "new_line")
        candidates_df = candidates_df.agg(F.min("crowd").alias("crowd"))
        enriched_df = candidates_df = stage(candidates_df, "nominations")
        for side in ("new", "old"):
            details_df = lines_df.select(
                "scope", "line", struct("ref", "lines", "hashes")
            )
            join_keys = ["scope", f"{side}_line"]
            hot_keys = find_hot_keys(candidates_df, None, join_keys).current()
            enriched_df = balanced_join(
                enriched_df,
                details_df.toDF(*join_keys, side),
                join_keys,
                "left",
                hot_keys=hot_keys,
            )
        return enriched_df


def _add_blocking_keys(
    lines_df: DataFrame, field_masks: Column, num_fields: int
) -> DataFrame:
    """Return one row per line and field bitmask, with the selected fields hashed into ``block``."""
    masked_hashes = [
        expr(f"if(getbit(view, {i}) = 1, hashes[{i}], 0)") for i in range(num_fields)
    ]
    return lines_df.withColumn("view", explode(field_masks)).select(
        IS_OLD, "scope", "ref", "view", "line", xxhash64(*masked_hashes).alias("block")
    )


def _generate_line_candidates(blocked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return old/new line pairs from blocks within the size limit, and the rows of oversized blocks."""
    block_keys = ["block", "scope"]
    is_old = col(IS_OLD)
    is_oversized = col("crowd") > _MAX_BLOCK_SIZE
    block_aggs = {"is_sought": F.max(is_old), "crowd": count_if(~is_old)}
    candidate_aggs = {
        "nominees": collect_list(when(~is_old & ~is_oversized, col("line")))
    }
    detail_cols = [
        name for name in blocked_df.columns if name not in (IS_OLD, "scope", "line")
    ]

    def filter_blocks(df: DataFrame, attach: AttachAggregates) -> DataFrame:
        shared_df = attach(df, block_keys, block_aggs).filter("is_sought AND crowd > 0")
        filtered_df = attach(shared_df, block_keys, candidate_aggs).filter(
            is_old | is_oversized
        )
        return filtered_df.withColumns(
            {name: when(is_oversized, col(name)) for name in detail_cols}
        )

    sized_df = stage(
        apply_within_groups(blocked_df, block_keys, filter_blocks), "blocks"
    )
    pairs_df = sized_df.filter(~is_oversized).selectExpr(
        "scope", "crowd", "line AS old_line", "explode(nominees) AS new_line"
    )
    return pairs_df, sized_df.filter(is_oversized).select(blocked_df.columns)


def _aggregate_document_keys() -> Column:
    """Aggregate a document's blocks into an exact fingerprint and edit-tolerant MinHash bands."""
    minhashes = [
        F.min(xxhash64("block", lit(seed))) for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    fingerprint = F.sum(col("block").cast("decimal(20,0)"))
    bands = [xxhash64(*band) for band in batched(minhashes, _HASHES_PER_BAND)]
    return array(xxhash64(fingerprint), *bands)


def _compute_fingerprints(blocked_df: DataFrame) -> DataFrame:
    """Compute each document's full (``whole``) and leave-one-line-out fingerprints as ``block``."""
    doc_keys = ["scope", "ref", "view"]
    line_hash = col("block").cast("decimal(20,0)")
    totals_df = blocked_df.groupBy(*doc_keys).agg(
        F.sum(line_hash).alias("total"), count("*").alias("size")
    )
    hash_sum = col("total") - when(col("whole"), 0).otherwise(line_hash)
    return (
        lookup(blocked_df, stage(totals_df, "totals"), doc_keys)
        .withColumn("whole", explode(lit([True, False])))
        .filter("whole OR size > 1")
        .select(
            IS_OLD, "scope", "ref", "whole", xxhash64("view", hash_sum).alias("block")
        )
        .distinct()
    )


def _find_pairs_within_one_line(fingerprints_df: DataFrame) -> DataFrame:
    """Find all document pairs whose fingerprints match, allowing one added or removed line."""
    block_keys = ["block", "scope"]
    is_old = col(IS_OLD)
    # The join key encodes which side is whole, so two leave-one-out fingerprints never match.
    whole_flags = when(col("whole"), lit([True, False])).otherwise(array(~is_old))
    keyed_df = fingerprints_df.withColumn("old_is_whole", explode(whole_flags))
    keyed_df = keyed_df.withColumn("block", xxhash64("block", "old_is_whole"))
    sizes_df = (
        keyed_df.filter(~is_old).groupBy(*block_keys).agg(count("*").alias("crowd"))
    )
    old_docs_df = stage(
        lookup(keyed_df.filter(is_old), sizes_df, block_keys, "inner"), "members"
    )
    return _join_on_block(old_docs_df, keyed_df.filter(~is_old))


def _pair_by_lsh_bands(subblocks_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Pair old and new documents within each sub-block using variable-length LSH bands.

    Each old document uses the shortest band whose bucket has new documents and is within the size
    limit. If there is none, it uses the longest band it shares with any new document.
    """
    subblock_keys = ["part", "scope"]
    is_old = col(IS_OLD)
    bucket_keys = ["block", *subblock_keys]
    band = xxhash64("part", left("signature", "length")).alias("block")
    best_band = F.min(struct(greatest("crowd", lit(_MAX_BLOCK_SIZE)), "length"))
    is_selected = is_old & (col("length") == col("choice.length"))

    def select_bands(df: DataFrame, attach: AttachAggregates) -> DataFrame:
        banded_df = df.distinct().withColumn("length", explode(lit(_BAND_LENGTHS)))
        banded_df = banded_df.select(IS_OLD, "ref", *subblock_keys, "length", band)
        sized_df = attach(
            banded_df,
            bucket_keys,
            {"crowd": count_if(~is_old), "is_sought": F.max(is_old)},
        )
        shared_df = sized_df.filter("is_sought AND crowd > 0")
        filtered_df = attach(
            shared_df, [*subblock_keys, "ref"], {"choice": best_band}
        ).filter(is_selected | ~is_old)
        filtered_df = attach(
            filtered_df, bucket_keys, {"is_chosen": F.max(is_old)}
        ).filter("is_chosen")
        return filtered_df.select(IS_OLD, "scope", "ref", "block", "crowd")

    members_df = lookup(
        subblocks_df.withColumnRenamed("block", "part"),
        _compute_minhash_signatures(lines_df),
        ["scope", "ref"],
    )
    selected_df = apply_within_groups(
        stage(members_df, "members"),
        subblock_keys,
        select_bands,
        growth=len(_BAND_LENGTHS),
    )
    selected_df = stage(selected_df, "bands")
    return _join_on_block(selected_df.filter(is_old), selected_df.filter(~is_old))


def _compute_minhash_signatures(lines_df: DataFrame) -> DataFrame:
    """Compute a MinHash signature of each document's cells and lines, one hex digit per hash."""
    cell_hashes = transform("hashes", lambda value, i: xxhash64(value, i))
    tokens = explode(array_append(cell_hashes, xxhash64("hashes"))).alias("token")
    minhashes = [
        F.min(xxhash64("token", lit(seed))) for seed in range(_BAND_LENGTHS[-1])
    ]
    signature = concat(*(F.hex(pmod(minhash, 16)) for minhash in minhashes)).alias(
        "signature"
    )
    signatures_df = (
        lines_df.select("scope", "ref", tokens).groupBy("scope", "ref").agg(signature)
    )
    return stage(signatures_df, "signatures")


def _join_on_block(old_docs_df: DataFrame, new_docs_df: DataFrame) -> DataFrame:
    """Join old and new documents on block and scope, keeping the block size (``crowd``)."""
    old_docs_df = old_docs_df.selectExpr("block", "scope", "ref AS old_ref", "crowd")
    new_docs_df = new_docs_df.selectExpr("block", "scope", "ref AS new_ref")
    return balanced_join(old_docs_df, new_docs_df, ["block", "scope"]).select(
        *_LINK_KEYS, "crowd"
    )


def _pair_lines_in_oversized_blocks(
    pairs_df: DataFrame, oversized_df: DataFrame
) -> DataFrame:
    """Expand document pairs into the old/new line pairs that share an oversized block."""
    old_lines_df, new_lines_df = (
        oversized_df.filter(predicate).selectExpr(
            "scope", "block", f"ref {side}_ref", f"line {side}_line"
        )
        for side, predicate in (("old", col(IS_OLD)), ("new", ~col(IS_OLD)))
    )
    # A Bloom filter prunes most blocks that are absent from the new document before the final join.
    bits = [
        expr(f"shiftleft(1L, int((block >> {6 * i}) & 63))")
        for i in range(_FILTER_WORDS)
    ]
    bloom_df = new_lines_df.groupBy("scope", "new_ref").agg(
        array(*map(bit_or, bits)).alias("words")
    )
    might_contain = all_of(
        col("words")[i].bitwiseAND(bit) != 0 for i, bit in enumerate(bits)
    )
    pairs_df = stage(
        pairs_df.groupBy(*_LINK_KEYS).agg(F.min("crowd").alias("crowd")), "pairs"
    )
    pairs_df = stage(lookup(pairs_df, bloom_df, ["scope", "new_ref"], "inner"), "pairs")
    probe_df = stage(
        balanced_join(pairs_df, old_lines_df, _OLD_DOC_KEYS)
        .filter(might_contain)
        .drop("words"),
        "sought",
    )
    line_pairs_df = balanced_join(probe_df, new_lines_df, ["scope", "new_ref", "block"])
    return line_pairs_df.drop("old_ref", "new_ref", "block")


def _build_threshold_features(
    name: str, value: Column, thresholds: Sequence[float]
) -> dict[str, Column]:
    """Build one indicator feature per threshold reached, so nearby values share model weights."""
    return {
        f"{name}>={threshold}": when(value >= threshold, True)
        for threshold in thresholds
    }


def learn_links(
    documents: DocumentSnapshots, renames_df: DataFrame, result_path: str
) -> DataFrame:
    """Train on renames from missed to new documents, then predict links for all missed documents.

    A document is held out if its lowest such ``rename_id`` is a multiple of five. The ``model`` and
    its holdout metrics (``quality``) are committed as a new version of the store at ``result_path``.
    """
    known_links_df = _get_known_links(documents, renames_df)
    is_holdout = F.min("rename_id") % _HOLDOUT_MODULUS == 0
    splits_df = known_links_df.groupBy(*_OLD_DOC_KEYS).agg(
        when(is_holdout, "test").otherwise("train").alias("split")
    )
    train_df = (
        semi_join(
            documents.candidates, splits_df.filter("split = 'train'"), _OLD_DOC_KEYS
        )
        .join(known_links_df, _LINK_KEYS, "left")
        .withColumn("label", col("rename_id").isNotNull())
    )
    with VersionedStore(renames_df.sparkSession, result_path).commit() as step:
        model = TraitModel.train(train_df, _REG_PARAM, step)
        links_df = stage(
            _select_best_links(documents, model).join(splits_df, _OLD_DOC_KEYS, "left"),
            "links",
        )
        report_metrics(
            _compute_metrics(links_df.filter("split = 'test'"), known_links_df), step
        )
    links_df = links_df.fillna({"split": "open"}).select(
        *_OLD_DOC_KEYS, "split", "new_ref", "score"
    )
    return links_df.withColumnRenamed("scope", documents.scope)


def _get_known_links(documents: DocumentSnapshots, renames_df: DataFrame) -> DataFrame:
    links_df = renames_df.withColumnRenamed(documents.scope, "scope").groupBy(
        *_LINK_KEYS
    )
    links_df = links_df.agg(F.min("rename_id").alias("rename_id"))
    from_missed_df = semi_join(links_df, documents.missed(), _OLD_DOC_KEYS)
    new_docs_df = documents.one_sided.filter(~col(IS_OLD)).withColumnRenamed(
        "ref", "new_ref"
    )
    return stage(semi_join(from_missed_df, new_docs_df, ["scope", "new_ref"]), "links")


def _compute_metrics(test_df: DataFrame, known_links_df: DataFrame) -> DataFrame:
    is_known = col("rename_id").isNotNull()
    is_linked = col("new_ref").isNotNull()
    return test_df.join(known_links_df, _LINK_KEYS, "left").agg(
        count("*").alias("test_documents"),
        count_if(is_known).alias("right"),
        count_if(is_linked & ~is_known).alias("wrong"),
        count_if(~is_linked).alias("unlinked"),
    )


def predict_links(documents: DocumentSnapshots, model: TraitModel) -> DataFrame:
    """Predict the most likely ``new_ref`` per missed document, or null if no ``score`` reaches 0.5."""
    return _select_best_links(documents, model).withColumnRenamed(
        "scope", documents.scope
    )


def _select_best_links(documents: DocumentSnapshots, model: TraitModel) -> DataFrame:
    best_links_df = (
        model.score(documents.candidates)
        .filter("score >= 0.5")
        .groupBy(*_OLD_DOC_KEYS)
        .agg(
            min_by("new_ref", struct(-col("score"), "new_ref")).alias("new_ref"),
            F.max("score").alias("score"),
        )
    )
    return documents.missed().join(best_links_df, _OLD_DOC_KEYS, "left")
