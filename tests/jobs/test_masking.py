from balcao.jobs.masking import masked_customer_export
from tests.support.frames import collect_by_key
from tests.support.shop import customer


def test_unmasked_names_are_not_written_to_storage(spark, warehouse, exports):
    folder = exports(
        clientes=[customer("c1", "Sra. Zulmira Quaresma"), customer("c2", None)]
    )
    masked_df = masked_customer_export(spark, folder, warehouse)
    assert collect_by_key(masked_df, "id_cliente", "nome_mascarado") == {
        "c1": "***",
        "c2": None,
    }
    assert (
        "zulmira"
        not in repr(spark.read.parquet(*masked_df.inputFiles()).collect()).lower()
    )
    assert warehouse["gold.clientes_segmentacao"].current() is None
