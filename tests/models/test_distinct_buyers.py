import random
from collections import defaultdict

from balcao.models.distinct_buyers import (
    BUYER_SKETCHES_TABLE,
    distinct_customers_estimate,
)
from balcao.vocabulary import WEEKDAYS
from tests.support.shop import sale


def test_estimates_are_within_five_percent_and_read_only_from_sketches(
    spark, warehouse, exports
):
    rng = random.Random(0)
    sales = [
        sale(
            f"v{i}",
            f"2026-01-0{rng.randint(1, 9)} 1{rng.randrange(3)}:30",
            customer="walk-in" if i % 3 == 0 else f"c{rng.randrange(15_000)}",
            channel=rng.choice(["ecommerce", "loja_fisica"]),
        )
        for i in range(30_000)
    ] + [sale("by an empty id", "2025-12-13 00:00", customer="")]
    buyers_by_group = defaultdict(list)
    for _, sold_at, buyer, _, channel, *_ in sales:
        levels = {
            "dia": str(sold_at.date()),
            "dia_semana": WEEKDAYS[sold_at.isoweekday() % 7],
            "canal": channel,
            "total": "Total",
        }
        for level in levels.items():
            buyers_by_group[level].append(buyer)

    source_dir = exports(vendas=[*sales, *sales[:100], sale("invalid", customer=None)])
    estimates_df = distinct_customers_estimate(spark, source_dir, warehouse)
    assert sorted(estimates_df.inputFiles()) == sorted(
        warehouse[BUYER_SKETCHES_TABLE].read().inputFiles()
    )
    for level, value, sale_count, estimate in estimates_df.collect():
        expected_buyers = buyers_by_group.pop((level, value))
        assert sale_count == len(expected_buyers)
        assert abs(estimate - len(set(expected_buyers))) <= 0.05 * len(
            set(expected_buyers)
        )
    assert not buyers_by_group
