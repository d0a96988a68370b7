import random
from itertools import combinations

from balcao.models.duplicates import duplicate_product_groups
from tests.support.frames import collect_by_key
from tests.support.graphs import find_connected_components, is_within_one_edit
from tests.support.shop import product


def test_duplicate_groups_match_pairwise_comparison(spark, exports):
    rng = random.Random(0)
    names = ["".join(rng.choices("aAbé😀", k=rng.randint(0, 5))) for _ in range(150)]
    names += 75 * ["Bola Azul"] + ["bola azu", "Bola  Azul", "Bóla Azur", None, None]
    brands = ["Zeta", "Zeta", "ZETA", "Ômega", "", None]
    products = {f"p{i}": (name, rng.choice(brands)) for i, name in enumerate(names)}

    normalized = {
        key: [text.lower() for text in fields]
        for key, fields in products.items()
        if all(fields)
    }
    edges = [
        (a, b)
        for (a, (name, brand)), (b, (other_name, other_brand)) in combinations(
            normalized.items(), 2
        )
        if brand == other_brand and is_within_one_edit(name, other_name)
    ]
    groups = find_connected_components([*edges, *((key, key) for key in products)])
    expected = {key: (min(group), len(group)) for group in groups for key in group}

    rows = [product(key, name, brand=brand) for key, (name, brand) in products.items()]
    groups_df = duplicate_product_groups(spark, exports(produtos=rows))
    assert collect_by_key(groups_df, "id_produto", "id_grupo", "tamanho") == expected


def test_distinct_products_form_singleton_groups(spark, exports):
    source_dir = exports(produtos=[product("p1", "Bola"), product("p2", "Tenda")])
    actual = collect_by_key(
        duplicate_product_groups(spark, source_dir), "id_produto", "id_grupo", "tamanho"
    )
    assert actual == {"p1": ("p1", 1), "p2": ("p2", 1)}
