"""Scoreboard of non-blocking data quality issues, computed in one pass over each silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from balcao.functions.columns import explode_records
from balcao.functions.money import amount, or_zero, total
from balcao.functions.text import has_honorific
from balcao.operators.frames import union_all
from balcao.policy import Policy
from balcao.vocabulary import HONORIFICS, SEVERITIES

ALERT, INFORMATIVE, CORRECTED = SEVERITIES

# Display names of the issues.
UNREGISTERED_PRODUCT_SALE = "Venda de produto não cadastrado"
SALE_BEFORE_CREATION = "Venda anterior à criação do produto"
SUSPECT_QUOTE = "Preço de concorrente abaixo de {percent:g}% do nosso"
LOW_COMPETITOR_COVERAGE = "Produto monitorado em menos de {competitors} concorrentes"
BRAND_MISMATCH = "Marca do produto diferente da marca citada no nome"
DUPLICATE_PRODUCT_NAME = "Produto com nome igual ao de outro produto"
NAME_WITH_HONORIFIC = "Nome de cliente com pronome de tratamento"
UNREGISTERED_CUSTOMER_SALE = "Venda para cliente não cadastrado"
UNREGISTERED_PRODUCT_QUOTE = "Preço de concorrente para produto não cadastrado"

_COLUMNS = ("regra", "tabela", "severidade", "linhas_afetadas", "receita_afetada")


def _problem(
    name: str, severity: str, row_count: Column, revenue: Column | None = None
) -> dict[str, Column]:
    """Build a scoreboard row from aggregates of an issue's affected row count and revenue."""
    return {
        "regra": lit(name),
        "severidade": lit(severity),
        "linhas_afetadas": or_zero(row_count),
        "receita_afetada": amount(lit(revenue)),
    }


def _aggregate_issues(
    table: str, df: DataFrame, *issues: dict[str, Column]
) -> DataFrame:
    return (
        df.agg(explode_records(issues))
        .withColumn("tabela", lit(table))
        .select(*_COLUMNS)
    )


def _count_sale_issues(sales: DataFrame) -> DataFrame:
    flags = {
        UNREGISTERED_PRODUCT_SALE: ~col("produto_cadastrado"),
        SALE_BEFORE_CREATION: col("venda_antes_do_cadastro"),
    }
    issues = [
        _problem(name, ALERT, count_if(flag), F.sum(when(flag, or_zero("receita"))))
        for name, flag in flags.items()
    ]
    return _aggregate_issues("silver.vendas", sales, *issues)


def _count_quote_issues(quotes: DataFrame, policy: Policy) -> DataFrame:
    counts_by_product = quotes.groupBy("id_produto").agg(
        count_if("preco_suspeito").alias("suspects"),
        count("nome_concorrente").alias("named"),
    )
    suspect_label = SUSPECT_QUOTE.format(percent=float(100 * policy.suspect_ratio))
    coverage_label = LOW_COMPETITOR_COVERAGE.format(
        competitors=policy.expected_competitors
    )
    return _aggregate_issues(
        "silver.preco_competidores",
        counts_by_product,
        _problem(suspect_label, ALERT, F.sum("suspects")),
        _problem(
            coverage_label,
            INFORMATIVE,
            count_if(col("named") < policy.expected_competitors),
        ),
    )


def _count_product_issues(products: DataFrame) -> DataFrame:
    counts_by_name = products.groupBy("nome_produto").agg(
        count("*").alias("sharing"),
        count_if("marca_divergente_do_nome").alias("citing"),
    )
    name_count = col("sharing")
    return _aggregate_issues(
        "silver.produtos",
        counts_by_name,
        _problem(BRAND_MISMATCH, ALERT, F.sum("citing")),
        _problem(
            DUPLICATE_PRODUCT_NAME, INFORMATIVE, F.sum(when(name_count > 1, name_count))
        ),
    )


def _count_customer_issues(customers: DataFrame) -> DataFrame:
    honorific_count = count_if(has_honorific("nome_original", HONORIFICS))
    return _aggregate_issues(
        "silver.clientes",
        customers,
        _problem(NAME_WITH_HONORIFIC, CORRECTED, honorific_count),
    )


def scoreboard(
    sales: DataFrame,
    quotes: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Summarize the four flagged silver tables in seven rows, one per issue."""
    issue_counts = [
        _count_sale_issues(sales),
        _count_quote_issues(quotes, policy),
        _count_product_issues(products),
        _count_customer_issues(customers),
    ]
    return union_all(issue_counts)


def count_orphan_records(
    sales: DataFrame, quotes: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return two extra scoreboard rows: sales to unknown customers, quotes for unknown products."""
    sales_by_customer = sales.groupBy("id_cliente").agg(
        count("*").alias("count"), total("receita").alias("receita")
    )
    orphan_sales = sales_by_customer.join(customers, "id_cliente", "left_anti")
    orphan_quotes = (
        quotes.groupBy("id_produto").count().join(catalogue, "id_produto", "left_anti")
    )
    sale_issue = _problem(
        UNREGISTERED_CUSTOMER_SALE, ALERT, F.sum("count"), F.sum("receita")
    )
    quote_issue = _problem(UNREGISTERED_PRODUCT_QUOTE, INFORMATIVE, F.sum("count"))
    return union_all(
        [
            _aggregate_issues("silver.vendas", orphan_sales, sale_issue),
            _aggregate_issues("silver.preco_competidores", orphan_quotes, quote_issue),
        ]
    )
