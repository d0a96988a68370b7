from balcao.jobs.screening import expectation_metrics, rejected_rows
from balcao.operators.expectations import ViolationAction, Rule
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import customer, sale


def test_extra_rules_are_evaluated_on_raw_or_silver_rows_by_action(
    spark, warehouse, exports
):
    folder = exports(
        vendas=[sale("bulk", units=500), sale("bulk", units=500), sale("v1")]
    )
    drop_rule = Rule("retail", "quantidade < 100", ViolationAction.DROP)
    warn_rule = Rule("cheap", "receita < 99", ViolationAction.WARN)
    expectation_metrics(spark, folder, warehouse, {"vendas": [drop_rule, warn_rule]})
    metrics = collect_by_key(
        warehouse["metrics.vendas"].read(), "regra", "acao", "avaliadas", "falhas"
    )
    assert (metrics["retail"], metrics["cheap"]) == (("drop", 3, 2), ("warn", 2, 1))


def test_rejected_row_is_stored_with_raw_values_only(spark, warehouse, exports):
    invalid_row = customer(None, " Sr. Ivo", state=" xx")
    rejected_df = rejected_rows(
        spark, exports(clientes=[customer("c1"), invalid_row]), warehouse
    )
    failed_rules = "id_cliente_preenchido,regiao_preenchida"
    assert collect_multiset(rejected_df) == {("clientes", None, failed_rules): 1}
    assert collect_multiset(warehouse["rejected.clientes"].read()) == {
        (*invalid_row, failed_rules): 1
    }
