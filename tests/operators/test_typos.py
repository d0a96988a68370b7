import random
from itertools import combinations

from balcao.operators.typos import find_one_edit_edges
from tests.support.frames import collect_multiset, create_df
from tests.support.graphs import find_connected_components, is_within_one_edit


def collect_typo_links(spark, records):
    rows = [(row_id, *record) for row_id, record in enumerate(records)]
    names_df = create_df(spark, "id int, brand string, name string", rows)
    return list(collect_multiset(find_one_edit_edges(names_df, "id", "brand", "name")))


def test_edges_yield_same_connected_components_as_brute_force(spark):
    rng = random.Random(0)
    names = ("".join(rng.choices("ab😀é ", k=rng.randint(0, 7))) for _ in range(400))
    records = sorted({(rng.choice("xy"), name) for name in names})
    brute_force_edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(records), 2)
        if left[0] == right[0] and is_within_one_edit(left[1], right[1])
    ]
    edges = collect_typo_links(spark, records)
    assert set(edges) <= set(brute_force_edges)
    assert find_connected_components(edges) == find_connected_components(
        brute_force_edges
    )


def test_long_names_are_compared_without_truncation(spark):
    prefix = 600 * "bola "
    records = [("x", prefix + suffix) for suffix in ("azul", "azur", "anil")]
    assert collect_typo_links(spark, records) == [(0, 1)]


def test_edge_count_is_linear_when_all_names_are_within_one_edit(spark):
    records = [("x", f"bola {chr(0x4E00 + offset)}") for offset in range(500)]
    assert len(collect_typo_links(spark, records)) == 499
