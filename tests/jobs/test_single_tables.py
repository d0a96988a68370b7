import pytest

from balcao.jobs import single_tables
from balcao.jobs.refresh import InvalidRowsError
from tests.support.frames import collect_multiset
from tests.support.shop import product


def test_rebuild_overwrites_table_unless_strict_validation_fails(
    spark, warehouse, exports
):
    single_tables.silver_products(spark, exports(), warehouse)
    folder = exports(produtos=[product("p2"), product("p3", price=0.0)])

    with pytest.raises(InvalidRowsError, match="preco_atual_positivo"):
        single_tables.silver_products(spark, folder, warehouse, strict=True)
    assert collect_multiset(warehouse["silver.produtos"].read(), "id_produto") == {
        ("p1",): 1
    }

    single_tables.silver_products(spark, folder, warehouse)
    assert collect_multiset(warehouse["silver.produtos"].read(), "id_produto") == {
        ("p2",): 1
    }
