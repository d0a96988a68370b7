from balcao.operators.components import connected_components
from tests.support.frames import create_df, collect_by_key
from tests.support.graphs import find_connected_components


def test_chain_star_and_cycle_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, 1000 + leaf) for leaf in range(1, 100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = [*chain, *star, *cycle, (3000, 3000)]
    labels = collect_by_key(
        connected_components(create_df(spark, "a int, b int", edges)),
        "node",
        "component",
    )
    assert len(set(labels.values())) == 4
    assert find_connected_components(labels.items()) == find_connected_components(edges)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(create_df(spark, "a int, b int", [])).collect() == []
