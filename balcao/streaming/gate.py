"""File-level validation: a sales file is accepted in full, or rejected if any row is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from balcao.operators.expectations import any_rule_fails, failed_rule_names
from balcao.operators.joins import lookup
from balcao.plans.rules import SALE_RULES
from balcao.plans.tables import Tables
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone, append_once, process_available_batches

FILE_VALIDATIONS = "metrics.arquivos"
ACCEPTED_SALES = "live.vendas_aceitas"


def validate_files(sales_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Return one validation result per file, with failed row counts per rule in `falhas`.

    Unregistered products are counted but never cause a file to be rejected.
    """
    registered_df = catalogue_df.select("id_produto", lit(True).alias("registered"))
    is_invalid = any_rule_fails(SALE_RULES)
    failure_counts = struct(
        *(count_if(rule.broken).alias(rule.name) for rule in SALE_RULES)
    )
    return (
        lookup(
            sales_df, registered_df, "id_produto", spread_by=["id_venda", "data_venda"]
        )
        .groupBy("arquivo_origem")
        .agg(
            count("*").alias("linhas"),
            count_if(is_invalid).alias("invalidas"),
            failed_rule_names(SALE_RULES, by_any_row=True).alias("regras"),
            count_if(~is_invalid & isnull("registered")).alias("nao_cadastradas"),
            failure_counts.alias("falhas"),
        )
        .withColumn(
            "status", when(col("invalidas") == 0, "ACEITO").otherwise("RECUSADO")
        )
    )


def gate_deliveries(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Record each new file's validation result, append accepted files, and report on all files."""
    validations_table = warehouse[FILE_VALIDATIONS]
    catalogue_df = tables.catalogue

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validations_df = validate_files(batch_df, catalogue_df).withColumn(
            "lote", lit(batch_id).cast("bigint")
        )
        append_once(validations_table, validations_df, batch_id)
        accepted_files_df = (
            validations_table.latest_addition()
            .filter("status = 'ACEITO'")
            .select("arquivo_origem")
        )
        accepted_df = lookup(
            batch_df,
            accepted_files_df,
            "arquivo_origem",
            "left_semi",
            spread_by=batch_df.columns,
        )
        append_once(
            warehouse[ACCEPTED_SALES], accepted_df.select(*batch_df.columns), batch_id
        )

    process_available_batches(
        landing.read(warehouse.spark, "vendas_lotes"),
        warehouse,
        ACCEPTED_SALES,
        process_batch,
    )
    return build_validation_report(warehouse)


def build_validation_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's validation result with its actual row count in the accepted table."""
    accepted_df = warehouse[ACCEPTED_SALES].read()
    validations_df = warehouse[FILE_VALIDATIONS].read()
    published_counts_df = accepted_df.groupBy("arquivo_origem").agg(
        count("*").alias("linhas_publicadas")
    )
    return (
        validations_df.drop("falhas", "lote")
        .join(published_counts_df, "arquivo_origem", "left")
        .fillna({"linhas_publicadas": 0})
    )
