from balcao.reports.crossings import best_sellers_by_dimension
from tests.support.frames import collect_multiset, count_shuffled_rows
from tests.support.shop import product, sale

BRAND_COUNT = 70


def test_distinct_buyer_counts_are_exact_without_shuffling_buyer_brand_pairs(
    spark, exports
):
    """Brand n is bought by the first n + 1 customers."""
    pairs = [
        (brand, buyer) for brand in range(BRAND_COUNT) for buyer in range(brand + 1)
    ]
    export_dir = exports(
        produtos=[product(f"p{n}", brand=f"b{n}") for n in range(BRAND_COUNT)],
        vendas=[
            sale(f"v{n}", product=f"p{brand}", customer=f"c{buyer}")
            for n, (brand, buyer) in enumerate(pairs * 2)
        ],
    )
    best_sellers_df = best_sellers_by_dimension(
        spark, export_dir, count=BRAND_COUNT - 1
    )
    expected = {
        (BRAND_COUNT - n, f"b{n}", 2 * (n + 1), n + 1): 1 for n in range(1, BRAND_COUNT)
    }
    brands_df = best_sellers_df.filter("dimensao = 'marca'")
    assert (
        collect_multiset(brands_df, "posicao", "valor", "vendas", "clientes")
        == expected
    )
    assert (
        max(n for n in count_shuffled_rows(best_sellers_df) if n != 2 * len(pairs))
        < len(pairs) / 2
    )
