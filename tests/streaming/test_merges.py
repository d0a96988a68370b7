from balcao import Tables
from balcao.streaming.merges import follow_catalogue, follow_time_channel
from tests.support.frames import collect_by_key
from tests.support.shop import add_load_metadata, product, sale


def test_catalogue_changes_update_price_tiers(spark, warehouse, exports, landing, land):
    land(
        "produtos_lotes",
        add_load_metadata(0, product("p1", price=600.0), product("p2", price=None)),
    )
    products_df = follow_catalogue(
        warehouse, landing, Tables.from_exports(spark, exports())
    )
    assert collect_by_key(products_df, "id_produto", "faixa_preco") == {"p1": "MEDIO"}
