from balcao.quality.freshness import FRESHNESS, delivery_freshness
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import add_load_metadata, get_load_time, sale


def test_freshness_resumes_from_stored_watermark(spark, warehouse, exports):
    newest_sale = sale("newest", "2026-01-12 01:00")
    late_sale = sale("late", "2025-12-01 01:00")
    loads = [
        *add_load_metadata(0, newest_sale, late_sale),
        *add_load_metadata(1, sale("broken", "2027-01-01", units=0)),
    ]
    delivery_freshness(spark, exports(vendas_lotes=loads), warehouse)

    loads = [
        *add_load_metadata(2, newest_sale),
        *add_load_metadata(3, sale("newer", "2026-01-12 01:01")),
    ]
    freshness_df = delivery_freshness(
        spark, exports(vendas=[], vendas_lotes=loads), warehouse
    )
    assert collect_by_key(
        freshness_df, "ingerido_em", "linhas", "atrasadas", "status"
    ) == {
        get_load_time(0): (2, 1, "OK"),
        get_load_time(1): (0, 0, "FALHOU"),
        get_load_time(2): (1, 1, "FALHOU"),
        get_load_time(3): (1, 0, "OK"),
    }


def test_incremental_freshness_matches_full_recompute_for_late_and_partial_loads(
    spark, warehouse, exports
):
    batches = {
        "a load": add_load_metadata(1, sale("a", "2026-01-12 05:00")),
        "a second file of it": add_load_metadata(
            1, sale("b", "2026-01-12 07:00"), file="second"
        ),
        "the rest of its first file": add_load_metadata(
            1, sale("a", "2026-01-12 05:00"), sale("c")
        ),
        "an older load": add_load_metadata(0, sale("d", "2026-01-12 06:00")),
        "nothing new": [],
    }
    ingested_rows = []
    for rows in batches.values():
        ingested_rows += rows
        export_dir = exports(vendas_lotes=ingested_rows)
        freshness_df = delivery_freshness(spark, export_dir, warehouse)
        assert collect_multiset(freshness_df) == collect_multiset(
            delivery_freshness(spark, export_dir)
        )
    assert collect_by_key(freshness_df, "ingerido_em", "linhas", "atrasadas")[
        get_load_time(1)
    ] == (4, 3)
    assert warehouse[FRESHNESS].require().number == 4
