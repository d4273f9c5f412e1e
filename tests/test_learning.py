"""Tests for the learned models: holdout accuracy, model persistence, and edge-case input."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.support import assert_rows_equal, collect_rows, run_sql, table
from tieout.learning.change_rules import explain_changes
from tieout.learning.links import DocumentSnapshots, learn_links, predict_links
from tieout.learning.traits import TraitModel
from tieout.learning.triage import score_report, triage_queue
from tieout.plans import learned
from tieout.plans.common_sql import LATEST_PAIRS, differences
from tieout.plans.dataset import ACCOUNT, VALUES, snapshots
from tieout.sources import scratch
from tieout.sources.store import VersionedStore
from tieout.sources.tables import read_table

UNMATCHED_DOCS_SQL = """(SELECT account_id, doc_ref AS {0}_ref FROM snapshot_{0}
    WHERE account_id IS NOT NULL AND doc_ref IS NOT NULL
    EXCEPT SELECT account_id, doc_ref FROM snapshot_{1})"""
KNOWN_LINKS_SQL = f"""
    SELECT account_id, old_ref, list(new_ref) FILTER (new_ref IS NOT NULL),
           CASE min(rename_id) % 5 = 0 WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'open' END
    FROM {UNMATCHED_DOCS_SQL.format("old", "new")}
    LEFT JOIN (FROM ref_renames JOIN {UNMATCHED_DOCS_SQL.format("new", "old")} USING (account_id, new_ref))
        USING (account_id, old_ref)
    GROUP BY ALL"""


def test_triage_ranks_holdout_defects_first_and_saved_model_matches(
    spark, data_dir, tmp_path
):
    queue_df = read_table(spark, str(data_dir / "sf0.01"), "review_queue")
    scores_df = triage_queue(queue_df, str(tmp_path))
    by_verdict = defaultdict(list)
    for row in scores_df.join(queue_df, "review_id").filter("split = 'test'").collect():
        by_verdict[row.verdict].append(row.score)
    pairwise_wins = [
        (a > b) + (a == b) / 2
        for a in by_verdict["defect"]
        for b in by_verdict["harmless"]
    ]
    auc = sum(pairwise_wins) / len(pairwise_wins)
    assert auc >= 0.8
    metrics = VersionedStore(spark, str(tmp_path)).read("quality").first()
    assert metrics.area_under_roc == pytest.approx(auc)

    rescored_df = score_report(queue_df, TraitModel.load(spark, str(tmp_path)))
    assert_rows_equal(
        rescored_df.select("review_id", "score", "predicted"), scores_df.drop("split")
    )

    # Holdout labels must not leak into training, so changing them must not affect the scores.
    is_holdout = expr("review_id % 5 = 0 AND verdict IS NOT NULL")
    relabeled_df = queue_df.withColumn(
        "verdict", when(is_holdout, "defect").otherwise(col("verdict"))
    )
    assert_rows_equal(
        triage_queue(relabeled_df.repartition(3), str(tmp_path)), scores_df
    )


def test_triage_scores_every_edge_case_row(spark, awkward_folder):
    scores = collect_rows(learned.learned_difference_triage(spark, str(awkward_folder)))
    splits_sql = """SELECT review_id, CASE WHEN verdict IN ('defect', 'harmless')
        THEN if(review_id % 5 = 0, 'test', 'train') ELSE 'open' END FROM review_queue"""
    assert_rows_equal([row[:2] for row in scores], run_sql(awkward_folder, splits_sql))
    for _, _, score, predicted in scores:
        assert 0 <= score <= 1 and (predicted == "defect") == (score >= 0.5)


def test_triage_with_single_class_returns_constant_score(
    spark, awkward_folder, tmp_path
):
    queue_df = read_table(spark, str(awkward_folder), "review_queue").replace(
        "harmless", "unsure"
    )
    assert triage_queue(queue_df, str(tmp_path)).select("score").distinct().count() == 1


def test_links_recover_holdout_renames_and_saved_model_matches(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.1")
    documents = DocumentSnapshots(
        *snapshots(spark, folder), ACCOUNT, "doc_ref", ["line_no", *VALUES]
    )
    links_df = learn_links(
        documents, read_table(spark, folder, "ref_renames"), str(tmp_path)
    )
    known_links = {
        row[:2]: row[2] for row in collect_rows(run_sql(folder, KNOWN_LINKS_SQL))
    }
    holdout = links_df.filter("split = 'test'").collect()
    num_correct = sum(row.new_ref in known_links[row[:2]] for row in holdout)
    num_incorrect = sum(row.new_ref is not None for row in holdout) - num_correct
    assert (
        len(holdout) >= 30
        and num_correct >= 0.8 * len(holdout)
        and num_incorrect <= 0.1 * len(holdout)
    )
    metrics = VersionedStore(spark, str(tmp_path)).read("quality").first()
    assert metrics[:3] == (len(holdout), num_correct, num_incorrect)
    model = TraitModel.load(spark, str(tmp_path))
    assert_rows_equal(predict_links(documents, model), links_df.drop("split"))


@pytest.mark.usefixtures("tiny_slices")
def test_links_cover_every_unmatched_edge_case_document(spark, awkward_folder):
    links = collect_rows(learned.learned_document_links(spark, str(awkward_folder)))
    expected = [
        (*row[:2], row[3])
        for row in collect_rows(run_sql(awkward_folder, KNOWN_LINKS_SQL))
    ]
    assert_rows_equal([row[:3] for row in links], expected)
    added_docs = collect_rows(
        run_sql(awkward_folder, f"FROM {UNMATCHED_DOCS_SQL.format('new', 'old')}")
    )
    for account, _, _, new_ref, score in links:
        assert (
            score is None
            if new_ref is None
            else (account, new_ref) in added_docs and score >= 0.5
        )


def test_candidates_include_true_match_when_documents_share_catalogue_lines(spark):
    documents = enumerate(product(range(6), repeat=3))
    lines = [
        (doc_id, *line) for doc_id, items in documents for line in enumerate(items)
    ]
    lines = table(spark, lines, "number int, line int, item int")
    fields = ["line", "item", "item * 3 AS price", "item % 2 AS unit"]
    old_df = lines.selectExpr(
        "1 AS account", "'old' || number AS ref", *fields, "'sent' AS status"
    )
    new_status_expr = "if(number % 2 = 0, 'sent', 'paid') AS status"
    new_df = lines.selectExpr(
        "1 AS account", "'new' || number AS ref", *fields, new_status_expr
    )
    candidates_df = DocumentSnapshots(
        old_df, new_df, "account", "ref", old_df.columns[2:]
    ).candidates
    candidate_pairs = set(collect_rows(candidates_df.select("old_ref", "new_ref")))
    assert candidate_pairs >= {
        (f"old{doc_id}", f"new{doc_id}") for doc_id in range(216)
    }
    assert len(candidate_pairs) < 216**2 / 4


def get_catalogue_candidates(
    spark, old_docs, new_docs, new_status: str = "sent"
) -> set[tuple]:
    """Return candidate pairs for one account. Each document is a list of (line number, item)."""

    def make_snapshot(side: str, documents, status: str):
        rows = [
            (f"{side}{doc_id}", *line)
            for doc_id, doc in enumerate(documents)
            for line in doc
        ]
        fields = ["line", "item", "item * 3 AS price", f"'{status}' AS status"]
        lines_df = table(spark, rows, "ref string, line int, item int")
        return lines_df.selectExpr("1 AS account", "ref", *fields)

    old_df = make_snapshot("old", old_docs, "sent")
    new_df = make_snapshot("new", new_docs, new_status)
    candidates_df = DocumentSnapshots(
        old_df, new_df, "account", "ref", old_df.columns[2:]
    ).candidates
    return set(collect_rows(candidates_df.select("old_ref", "new_ref")))


def test_candidates_include_true_match_after_line_is_added_or_removed(spark):
    rng = random.Random(0)
    old_docs = [
        [*enumerate(items)]
        for items in rng.sample([*product(range(7), repeat=4)], 1500)
    ]
    new_docs = [[*doc, (4, rng.randrange(7))] for doc in old_docs[:1000]]
    new_docs += [rng.sample(doc, 3) for doc in old_docs[1000:]]
    candidate_pairs = get_catalogue_candidates(spark, old_docs, new_docs, "paid")
    first_id_by_content = {}
    match_ids = [
        first_id_by_content.setdefault(frozenset(doc), doc_id)
        for doc_id, doc in enumerate(new_docs)
    ]
    missed_pairs = {
        (f"old{doc_id}", f"new{match_id}") for doc_id, match_id in enumerate(match_ids)
    } - candidate_pairs
    assert len(missed_pairs) == 0
    assert len(candidate_pairs) < 1500**2 / 10


def test_keeps_all_candidates_tied_on_similarity(spark):
    shared = [(line, 0) for line in range(12)]
    candidate_pairs = get_catalogue_candidates(
        spark, [shared], [[*shared, (12, item)] for item in range(1, 41)]
    )
    assert len(candidate_pairs) == 40


def test_near_duplicate_documents_are_not_materialized_once_per_band(
    spark, monkeypatch
):
    stored_dfs, original_store = [], scratch._store

    def store_spy(*args):
        stored_dfs.append(original_store(*args))
        return stored_dfs[-1]

    monkeypatch.setattr(scratch, "_store", store_spy)
    shared = [(line, 0) for line in range(9)]
    candidate_pairs = get_catalogue_candidates(
        spark, [shared], [[*shared, (9, item)] for item in range(1, 31)]
    )
    assert len(candidate_pairs) == 30
    num_lines = 9 + 30 * 10
    assert max(df.count() for df in stored_dfs) < 30 * num_lines


def test_injected_rules_are_recovered_from_noisy_data(spark):
    old_df = spark.range(3000).selectExpr(
        "id",
        "concat('team-', id % 5) AS team",
        "CAST(10 + id * 0.37 AS DECIMAL(9,2)) AS amount",
        "date_add(DATE'2025-01-01', int(id % 97)) AS due",
        "if(id % 7 = 0, 'sent', 'paid') AS status",
    )
    new_df = old_df.selectExpr(
        "id",
        "if(id % 3 = 0, 'api', 'web') AS channel",
        """CAST(CASE WHEN id % 101 = 1 THEN amount + id WHEN id % 15 = 0 THEN amount * 1.03
                ELSE amount END AS DECIMAL(9,2)) AS amount""",
        "if(id % 5 = 2, date_add(due, 14), due) AS due",
        "if(status = 'sent', 'mailed', status) AS status",
    )
    context_cols = ["team", "channel", "status"]
    result_df = explain_changes(
        old_df, new_df, ["id"], ["amount", "due", "status"], context_cols
    )
    assert_rows_equal(
        result_df.filter("kind = 'rule'").select(
            "rule_id", "column_name", "effect", "condition"
        ),
        [
            (1, "due", "days added: 14", "team = team-2"),
            (2, "status", "set to mailed", "status = sent"),
            (3, "amount", "times 1.03", "team = team-0 and channel = api"),
        ],
    )
    unexplained_df = result_df.filter("kind = 'unexplained'").select("id")
    assert_rows_equal(unexplained_df, [(row_id,) for row_id in range(1, 3000, 101)])


def test_rule_and_unexplained_cell_counts_sum_to_diff_total(spark, folder):
    diff_counts_sql = (
        f"SELECT column_name, count(*) FROM {differences(LATEST_PAIRS)} GROUP BY ALL"
    )
    result_df = learned.learned_change_rules(spark, folder)
    assert_rows_equal(
        result_df.groupBy("column_name").agg(F.sum("cells")),
        run_sql(folder, diff_counts_sql),
    )


def test_few_unrelated_changes_produce_no_rules(spark):
    old_df = table(spark, [(n, n) for n in range(50)], "id int, v int")
    new_df = table(spark, [(n, n * n) for n in range(50)], "id int, v int")
    assert (
        explain_changes(old_df, new_df, ["id"], ["v"], [])
        .filter("kind = 'rule'")
        .isEmpty()
    )
