from collections import Counter

import numpy as np
import pytest

from balcao.llm.boosting import BoostingConfig, fit_forest
from balcao.llm.corpus import sample_labelled_rows
from balcao.llm.quality import score_quality, statistics_of
from balcao.llm.queries import quality_scores
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    create_df_with_conflicting_columns,
)
from tests.support.frames import collect_multiset, create_df, collect_by_key

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def rings():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    features[:, 3] = 1
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)


def test_forest_learns_nonlinear_decision_boundary(rings):
    features, labels = rings
    forest = fit_forest(features[:2000], labels[:2000])
    assert ((forest.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.96


def test_vectorized_prediction_matches_per_tree_traversal(rings):
    features, labels = rings
    forest = fit_forest(features, labels, BoostingConfig(trees=5, depth=3))
    log_odds = np.full(50, forest.prior)
    for row, tree in np.ndindex(50, 5):
        node = 0
        while node < 7:
            goes_right = (
                features[row, forest.features[tree, node]]
                > forest.thresholds[tree, node]
            )
            node = 2 * node + (2 if goes_right else 1)
        log_odds[row] += forest.leaves[tree, node - 7]
    assert forest.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_statistics_for_short_and_empty_text():
    stats = statistics_of("Go go GO!\nStop here.\nStop here.")
    assert stats[:5] == pytest.approx((7, 25 / 7, 7 / 3, 4 / 7, 2 / 7))
    assert (stats.repeated_line_share, stats.upper_share) == (10 / 31, 5 / 31)
    assert not any(statistics_of(""))


def test_scores_every_row_despite_malformed_rows_and_labels(spark):
    rows = [
        (n, generate_text(n) if n % 2 else generate_text(n).upper().replace(" ", "!! "))
        for n in range(10, 90)
    ]
    labels = [(n, n % 2) for n in range(10, 70)] + [
        (11, 1),
        (None, 0),
        (71, None),
        (999, 1),
    ]
    rows += make_edge_case_rows(generate_text(0))
    scores_df = score_quality(
        create_df_with_conflicting_columns(spark, rows),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    scored_rows = scores_df.collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scored_rows
        if (row.doc_id or 0) >= 70
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(500).selectExpr("id AS doc_id")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 2) AS label")
    sample = collect_multiset(sample_labelled_rows(docs_df, labels_df, most=40))
    assert len(sample) == 40 and sample == collect_multiset(
        sample_labelled_rows(docs_df, labels_df.repartition(3), most=40)
    )


def test_holdout_accuracy_exceeds_threshold(spark, samples):
    scores_df = quality_scores(spark, str(samples / "sf0.01")).filter("held_out")
    predicted = collect_by_key(scores_df, "doc_id", "predicted")
    labels = [
        row
        for row in read_sample_table(samples, "labels")
        if row["doc_id"] in predicted
    ]
    assert (
        np.mean([row["quality"] == predicted[row["doc_id"]] for row in labels]) > 0.95
    )
