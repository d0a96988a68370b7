from balcao.incremental.repair import late_registration_repair
from balcao.statements import statement
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import add_load_metadata, product, sale


def test_repair_is_reverted_when_product_creation_date_is_restored(
    spark, warehouse, exports
):
    first_load = add_load_metadata(0, product("p1", created="2026-01-12"))
    for loads, expected_flag in (
        (first_load, True),
        (first_load + add_load_metadata(1, product("p1")), False),
    ):
        changed_df = late_registration_repair(
            spark, exports(produtos_lotes=loads), warehouse
        )
        assert collect_by_key(changed_df, "id_venda", "venda_antes_do_cadastro") == {
            "v1": expected_flag
        }


def test_repair_updates_only_flags_and_is_idempotent(spark, warehouse, exports):
    folder = exports(
        vendas=[sale("sound"), sale("orphan", product="p2")],
        produtos_lotes=add_load_metadata(0, product("p2", created="2026-01-12")),
    )
    first_run_df, second_run_df = (
        late_registration_repair(spark, folder, warehouse) for _ in range(2)
    )
    assert collect_by_key(
        first_run_df, "id_venda", "cadastrado_original", "antes_original"
    ) == {"orphan": (False, False)}
    assert not collect_multiset(second_run_df)
    flag_columns = ("produto_cadastrado", "venda_antes_do_cadastro")
    assert collect_by_key(
        warehouse["silver.vendas"].read(), "id_venda", *flag_columns, "receita"
    ) == {
        "sound": (True, False, 10),
        "orphan": (True, True, 10),
    }
