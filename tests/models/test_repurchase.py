from statistics import fmean

import pytest

from balcao.models.repurchase import repurchase_propensity
from tests.support.awkward_shop import generate_edge_case_exports, make_invalid_exports
from tests.support.frames import collect_by_key
from tests.support.shop import customer, sale


def test_regular_customers_outscore_lapsed_and_future_sales_do_not_leak(spark, exports):
    purchase_days = {"regular": range(13, 32, 2), "lapsed": [13], "never": []}
    customer_ids = [f"{cohort} {i}" for cohort in purchase_days for i in range(10)]
    sales = [
        sale(f"{customer_id}/{day}", f"2025-12-{day} 12:00", customer=customer_id)
        for customer_id in customer_ids
        for day in purchase_days[customer_id.split()[0]]
    ]
    null_id_sales = [
        row for row in generate_edge_case_exports()["vendas"] if row[0] is None
    ]

    def compute_scores(*future_sales):
        source_dir = exports(
            clientes=list(map(customer, customer_ids)),
            vendas=[*sales, *null_id_sales, *future_sales],
        )
        scores_df = repurchase_propensity(spark, source_dir)
        return collect_by_key(
            scores_df, "id_cliente", "probabilidade", "compras_antes", "comprou"
        )

    before = compute_scores()
    after = compute_scores(sale("surprise", "2026-01-05 00:00", customer="never 0"))
    assert 1 > before["regular 0"][0] > before["lapsed 0"][0] > 0
    assert before["regular 0"][1:] == (10, False)
    assert after == before | {"never 0": (before["never 0"][0], 0, True)}


def test_no_customers_returns_empty_result(spark, exports):
    assert repurchase_propensity(spark, exports(**make_invalid_exports())).isEmpty()


def test_holdout_scores_meet_auc_and_calibration_thresholds(spark, warehouse, samples):
    scores = repurchase_propensity(spark, str(samples / "sf0.01"), warehouse).collect()
    positive_scores = [row.probabilidade for row in scores if row.comprou]
    negative_scores = [row.probabilidade for row in scores if not row.comprou]

    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    mean_score = fmean(positive_scores + negative_scores)
    positive_rate = len(positive_scores) / len(scores)
    assert auc >= 0.75 and abs(mean_score - positive_rate) <= 0.1
    assert tuple(warehouse["metrics.recompra"].read().first()) == pytest.approx(
        (auc, mean_score, positive_rate)
    )
