"""Masked customer export for users who are not authorized to see personal names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from balcao.plans import gold
from balcao.plans.tables import Source, open_job
from balcao.sources.warehouse import Warehouse

MASKED_CUSTOMERS_TABLE = "shared.clientes"


def masked_customer_export(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write ranked customers to `shared.clientes`, replacing each name with a fixed mask.

    Initials or name length could help re-identify a customer, and hashes are vulnerable to
    dictionary attacks. A fixed mask reveals only whether the name was null.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    masked_df = tables.customer_totals.select(
        "id_cliente",
        when(isnotnull("nome_cliente"), "***").alias("nome_mascarado"),
        "estado",
        "regiao",
        "segmento_cliente",
        "total_compras",
        "receita",
    )
    # Ranking materializes its input in the shared directory, so names must be masked first.
    ranked_df = gold.rank_customers(masked_df)
    return (
        warehouse[MASKED_CUSTOMERS_TABLE]
        .replace(ranked_df, comment="All customers, unnamed.")
        .read()
    )
