"""Audits that list the records behind each data quality issue so they can be fixed upstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from balcao.functions.money import or_zero, total
from balcao.functions.text import concat_distinct, null_safe_key
from balcao.operators.dedupe import summarize_key_duplicates
from balcao.operators.frames import union_all
from balcao.operators.joins import lookup
from balcao.operators.profiles import profile_columns
from balcao.plans import silver
from balcao.plans.declarations import SILVER_TABLES
from balcao.plans.tables import Source, Tables


def _audit_duplicate_keys(
    table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    has_key = isnotnull(key_cols[0])
    row_count = col("copies")
    return summarize_key_duplicates(df, key_cols).agg(
        lit(table_name).alias("tabela"),
        or_zero(F.sum(row_count)).alias("linhas"),
        or_zero(F.sum(when(~has_key, row_count))).alias("sem_chave"),
        count_if(has_key).alias("chaves"),
        count_if(has_key & (row_count > 1)).alias("chaves_repetidas"),
        count_if(has_key & col("conflicting")).alias("chaves_em_conflito"),
        or_zero(F.sum(when(has_key, row_count - 1))).alias("linhas_excedentes"),
    )


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys in each raw export, distinguishing exact duplicates from conflicts."""
    tables = Tables.of(spark, source)
    keys = {table.short_name: table.key for table in SILVER_TABLES}
    return union_all(
        _audit_duplicate_keys(name, tables.raw(name), key) for name, key in keys.items()
    )


def _count_key_references(
    df: DataFrame, relation: str, key: str, *extra_aggs: Column
) -> DataFrame:
    key_counts = df.groupBy(key).agg(count("*").alias("linhas"), *extra_aggs)
    return key_counts.withColumn("relacao", lit(relation))


def _find_orphan_keys(
    references: DataFrame, key: str, dimension: DataFrame, raw: DataFrame
) -> DataFrame:
    raw_keys = raw.select(key).distinct().withColumn("motivo", lit("REJEITADO"))
    return (
        references.join(dimension.select(key), key, "left_anti")
        .join(raw_keys, key, "left")
        .fillna({"motivo": "AUSENTE"})
        .select("relacao", col(key).alias("id_ausente"), "motivo", "linhas", "receita")
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys in sales or quotes that have no dimension row, with the affected revenue.

    A key is REJEITADO if it was exported only in invalid rows, and AUSENTE if never exported.
    """
    tables = Tables.of(spark, source)
    revenue = total("receita").alias("receita")
    sold_products = _count_key_references(
        tables.sale_lines, "venda_produto", "id_produto", revenue
    )
    quoted_products = _count_key_references(
        tables.quotes, "preco_produto", "id_produto"
    )
    customer_refs = _count_key_references(
        tables.sale_lines, "venda_cliente", "id_cliente", revenue
    )
    product_refs = union_all([sold_products, quoted_products])
    return union_all(
        [
            _find_orphan_keys(
                product_refs, "id_produto", tables.catalogue, tables.raw("produtos")
            ),
            _find_orphan_keys(
                customer_refs, "id_cliente", tables.customers, tables.raw("clientes")
            ),
        ]
    )


def sales_before_creation(spark: SparkSession, source: Source) -> DataFrame:
    """Find products sold before their creation date, which indicates that the date is wrong."""
    tables = Tables.of(spark, source)
    is_before_creation = col("venda_antes_do_cadastro")
    sales_by_product = tables.sales.groupBy("id_produto").agg(
        F.min(when(is_before_creation, col("data_venda"))).alias("primeira_venda"),
        count_if(is_before_creation).alias("vendas_antes"),
        total(when(is_before_creation, col("receita"))).alias("receita_antes"),
        count("*").alias("total_vendas"),
    )
    products = tables.catalogue.select("id_produto", "nome_produto", "data_criacao")
    return products.join(sales_by_product.filter("vendas_antes > 0"), "id_produto")


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing values, distinct values, spelling variants and ranges of every raw column.

    The data is not cleaned first, so the profile shows which rules a new export would need.
    """
    tables = Tables.of(spark, source)
    return union_all(
        profile_columns(tables.as_sent(name)).select(lit(name).alias("tabela"), "*")
        for name in (table.short_name for table in SILVER_TABLES)
    )


def brand_mismatch_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each product with every other brand that appears as a whole word in its name."""
    catalogue = Tables.of(spark, source).catalogue
    mismatches = silver.find_brand_mismatches(catalogue).distinct()
    return mismatches.join(
        catalogue.select("id_produto", "nome_produto", "marca"), "id_produto"
    )


def homonym_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find products with duplicate names, which grouping by name would merge. Null names match."""
    products = (
        Tables.of(spark, source)
        .catalogue.select("id_produto", "nome_produto", "categoria", "marca")
        .withColumn("name", null_safe_key("nome_produto"))
    )
    duplicates = (
        products.groupBy("name")
        .agg(count("*").alias("mesmo_nome"))
        .filter("mesmo_nome > 1")
    )
    return lookup(products, duplicates, "name", "inner", spread_by=["id_produto"]).drop(
        "name"
    )


def thin_competitor_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find products quoted by fewer competitors than expected, including those with no quotes."""
    tables = Tables.of(spark, source)
    products = tables.catalogue.select(
        "id_produto", lit(True).alias("produto_cadastrado")
    )
    coverage = tables.quotes.groupBy("id_produto").agg(
        lit(True).alias("monitorado"),
        count("nome_concorrente").alias("total_concorrentes"),
        concat_distinct("nome_concorrente").alias("concorrentes"),
    )
    return (
        products.join(coverage, "id_produto", "full")
        .fillna(False)
        .fillna({"total_concorrentes": 0, "concorrentes": ""})
        .filter(col("total_concorrentes") < tables.policy.expected_competitors)
    )
