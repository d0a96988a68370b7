import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import median_low

import pytest

from balcao import Tables
from balcao.models.segment_limits import (
    customer_revenue_quantiles,
    segment_limits_refit,
)
from tests.support.frames import collect_multiset
from tests.support.shop import customer, sale

_rng = random.Random(0)
REVENUES = {
    "long tail": [round(_rng.lognormvariate(9, 1), 2) for _ in range(200)] + [9e7],
    "ties and no middle segment": [10.0, 10.0, 10.0, 12000.0, 12000.01, 23990.0],
    "one buyer": [17000.0],
    "no buyer": [],
}


def compute_reference_k_medians(revenues):
    def assign_clusters(get_label):
        clusters = defaultdict(list)
        for revenue in revenues:
            clusters[get_label(revenue)].append(revenue)
        return clusters

    clusters = assign_clusters(
        lambda r: "VIP" if r >= 22000 else "TOP_TIER" if r >= 17000 else "REGULAR"
    )
    for iteration in range(1, 51):
        centres = {name: median_low(members) for name, members in clusters.items()}
        clusters = assign_clusters(
            lambda r: min(centres, key=lambda c: (abs(r - centres[c]), centres[c]))
        )
        if all(
            1000 * abs(median_low(clusters[name]) - old_centre) <= old_centre
            for name, old_centre in centres.items()
        ):
            break
    return {
        (name, median_low(members), len(members), min(members), max(members), iteration)
        for name, members in clusters.items()
    }


@pytest.mark.parametrize("shape", REVENUES)
def test_refit_matches_reference_k_medians(spark, exports, shape):
    revenue_by_customer = {
        f"c{i}": revenue for i, revenue in enumerate(REVENUES[shape])
    }
    source_dir = exports(
        clientes=[*map(customer, revenue_by_customer), customer("never bought")],
        vendas=[
            sale(key, customer=key, price=revenue)
            for key, revenue in revenue_by_customer.items()
        ],
    )
    expected = compute_reference_k_medians(
        [Decimal(repr(revenue)) for revenue in revenue_by_customer.values()]
    )
    assert set(collect_multiset(segment_limits_refit(spark, source_dir))) == expected


def test_revenue_quantiles_are_within_rank_tolerance(spark, awkward_exports):
    revenues_by_region = defaultdict(list)
    for row in Tables.from_exports(spark, awkward_exports).customer_totals.collect():
        revenues_by_region[row.regiao].append(row.receita)
        revenues_by_region["Total"].append(row.receita)

    quantiles = customer_revenue_quantiles(spark, awkward_exports).collect()
    assert len(quantiles) == 8 * len(revenues_by_region)
    for region, percentile, customer_count, revenue in quantiles:
        revenues = sorted(revenues_by_region[region])
        rank = customer_count * percentile / 100
        assert customer_count == len(revenues) and revenue in revenues
        assert (
            bisect_left(revenues, revenue)
            <= rank
            <= bisect_right(revenues, revenue) + 1
        )
