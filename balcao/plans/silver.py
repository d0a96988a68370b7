"""Silver layer: validated, deduplicated rows with decimal prices and data quality flags.

Each table is built in two steps. The first cleans a single source; the second adds the flags that
require a join. Consumers that do not need the flags can use the first step and skip the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    hour,
    isnotnull,
    lit,
    lower,
    to_date,
    trim,
    upper,
    when,
)

from balcao.functions.dates import parse_utc, weekday_name
from balcao.functions.labels import assign_tier
from balcao.functions.money import AMOUNT_TYPE, to_price
from balcao.functions.text import strip_honorific, title_case_name
from balcao.operators.dedupe import deduplicate_with_prefilter, deduplicate_by_key
from balcao.operators.expectations import filter_valid
from balcao.operators.joins import LookupJoin, lookup, sparse_lookup
from balcao.operators.phrases import find_phrases
from balcao.plans.rules import CUSTOMER_RULES, PRODUCT_RULES, QUOTE_RULES, SALE_RULES
from balcao.policy import Policy
from balcao.session import fits_broadcast
from balcao.vocabulary import HONORIFICS, NAME_PARTICLES, WEEKDAYS

# Deduplication keeps the version of each key that sorts highest by these columns.
SALE_PRECEDENCE = (
    "data_venda",
    "id_cliente",
    "id_produto",
    "canal_venda",
    "quantidade",
    "preco_unitario",
)
PRODUCT_PRECEDENCE = (
    "data_criacao",
    "preco_atual",
    "nome_recebido",
    "categoria",
    "marca",
)
CUSTOMER_PRECEDENCE = ("data_cadastro", "nome_original", "estado", "pais")
QUOTE_KEY = ("id_produto", "nome_concorrente")
QUOTE_PRECEDENCE = ("data_coleta", "preco_concorrente")


def revenue() -> Column:
    """Compute sale revenue to the cent. Values of 10^16 or more become null and add 0 to sums."""
    return (col("quantidade") * col("preco_unitario")).try_cast(AMOUNT_TYPE)


def weekday_columns(date_col: str) -> dict[str, Column]:
    """Return the weekday number and name columns for a date column."""
    return {
        "dia_semana_num": dayofweek(date_col),
        "dia_semana": weekday_name(date_col, WEEKDAYS),
    }


def calendar_columns() -> dict[str, Column]:
    """Return the date, hour and weekday columns of a sale."""
    date_and_hour = {"data": to_date("data_venda"), "hora": hour("data_venda")}
    return date_and_hour | weekday_columns("data_venda")


def derived_columns() -> dict[str, Column]:
    """Return the revenue and calendar columns, which depend only on the sale row itself."""
    return {"receita": revenue(), **calendar_columns()}


def sold_before_creation() -> Column:
    """Check whether a sale precedes its product's creation date; false if that date is null."""
    return coalesce(col("data_venda") < col("data_criacao"), lit(False))


def prepare_sale_versions(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter a sales export or batch to valid rows and round prices to cents. Keeps duplicates."""
    return (
        filter_valid(raw, SALE_RULES)
        .select("id_venda", *SALE_PRECEDENCE, *extra_cols)
        .withColumn("preco_unitario", to_price("preco_unitario"))
    )


def sale_lines(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate sales, then add the revenue and calendar columns."""
    sales = deduplicate_with_prefilter(
        prepare_sale_versions(raw), ["id_venda"], SALE_PRECEDENCE
    )
    return sales.withColumns(derived_columns())


def _find_products_to_flag(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sold products that are unregistered or were first sold before their creation date."""
    first_sales = sales.groupBy("id_produto").agg(
        F.min("data_venda").alias("data_venda")
    )
    return (
        first_sales.join(products, "id_produto", "left")
        .fillna({"_found": False})
        .filter(~col("_found") | sold_before_creation())
        .drop("data_venda")
    )


def flag_sales(
    sales: DataFrame,
    catalogue: DataFrame,
    extra_cols: Sequence[str] = (),
    profile: DataFrame | None = None,
    join: LookupJoin = lookup,
) -> DataFrame:
    """Flag sales of unregistered products and sales that precede their product's creation.

    `extra_cols` lists catalogue columns to add in the same join. If it is empty and neither side
    can be broadcast, only sales of suspect products need to be joined. `profile` is a cheaper scan
    than `sales` and must contain every (`id_produto`, `data_venda`) pair in `sales`.
    """
    products = catalogue.select(
        "id_produto", "data_criacao", *extra_cols, lit(True).alias("_found")
    )
    profile = sales if profile is None else profile
    if extra_cols or fits_broadcast(products) or fits_broadcast(profile):
        joined = join(
            sales, products, "id_produto", spread_by=["id_venda"], profile=profile
        )
        is_registered = isnotnull("_found")
    else:
        suspect_products = _find_products_to_flag(profile, products)
        joined = sparse_lookup(
            sales, suspect_products, "id_produto", spread_by=["id_venda"]
        )
        is_registered = coalesce("_found", lit(True))
    return (
        joined.withColumn("produto_cadastrado", is_registered)
        .withColumn("venda_antes_do_cadastro", sold_before_creation())
        .drop("_found", "data_criacao")
    )


def prepare_product_versions(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter a catalogue export or batch to valid rows. `nome_recebido` is the untrimmed name."""
    return filter_valid(raw, PRODUCT_RULES).select(
        "id_produto",
        col("nome_produto").alias("nome_recebido"),
        "categoria",
        "marca",
        to_price("preco_atual").alias("preco_atual"),
        "data_criacao",
        *extra_cols,
    )


def price_tier(price_col: str, policy: Policy) -> Column:
    """Assign a price tier based on the list price."""
    thresholds = {"PREMIUM": policy.premium_above, "MEDIO": policy.medium_above}
    return assign_tier(price_col, thresholds, "BASICO", inclusive=False)


def derived_product_columns(policy: Policy) -> dict[str, Column]:
    """Return the trimmed name and price tier columns of a product version."""
    return {
        "nome_produto": trim("nome_recebido"),
        "faixa_preco": price_tier("preco_atual", policy),
    }


def catalogue(raw: DataFrame, policy: Policy) -> DataFrame:
    """Validate and deduplicate products, then trim names and add the price tier."""
    products = deduplicate_by_key(
        prepare_product_versions(raw), ["id_produto"], PRODUCT_PRECEDENCE
    )
    return products.withColumns(derived_product_columns(policy)).drop("nome_recebido")


def brand_search_term() -> Column:
    """Return the lowercased brand as `marca_citada` for matching in names; null if blank."""
    return when(trim("marca") != "", lower("marca")).alias("marca_citada")


def find_brand_mismatches(
    products: DataFrame, brands: DataFrame | None = None
) -> DataFrame:
    """Return one row for each mention of a different brand in a product's name.

    `brands` holds the search terms in `marca_citada` and defaults to the brands in `products`.
    """
    brands = products.select(brand_search_term()) if brands is None else brands
    names = products.select(
        "id_produto", lower("nome_produto").alias("name"), lower("marca").alias("own")
    )
    matches = find_phrases(names, ["id_produto"], "name", brands, "marca_citada")
    return matches.filter("marca_citada <> own").select("id_produto", "marca_citada")


def flag_products(products: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Flag products whose name mentions a brand other than their own."""
    mismatch_counts = (
        find_brand_mismatches(products, brands).groupBy("id_produto").count()
    )
    return (
        products.join(mismatch_counts, "id_produto", "left")
        .withColumn("marca_divergente_do_nome", isnotnull("count"))
        .drop("count")
    )


def add_customer_location(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Add the normalized state code (`sigla`), state name and region to every raw customer row."""
    state_lookup = states.selectExpr(
        "sigla", "nome AS nome_estado", "regiao_nome AS regiao"
    )
    with_state_code = raw.withColumn("sigla", upper(trim("estado")))
    return lookup(with_state_code, state_lookup, "sigla", spread_by=["id_cliente"])


def customers(customers_with_location: DataFrame) -> DataFrame:
    """Validate and deduplicate customers, adding a cleaned display name alongside the original."""
    versions = filter_valid(customers_with_location, CUSTOMER_RULES).select(
        "id_cliente",
        col("nome_cliente").alias("nome_original"),
        col("sigla").alias("estado"),
        "nome_estado",
        "regiao",
        "pais",
        "data_cadastro",
    )
    display_name = title_case_name(
        strip_honorific("nome_original", HONORIFICS), NAME_PARTICLES
    )
    deduplicated = deduplicate_by_key(versions, ["id_cliente"], CUSTOMER_PRECEDENCE)
    return deduplicated.withColumn("nome_cliente", display_name)


def prepare_quote_versions(raw: DataFrame) -> DataFrame:
    """Return valid competitor prices, keeping duplicates. Unparseable timestamps become null."""
    return filter_valid(raw, QUOTE_RULES).select(
        *QUOTE_KEY,
        to_price("preco_concorrente").alias("preco_concorrente"),
        parse_utc("data_coleta").alias("data_coleta"),
    )


def quotes(raw: DataFrame) -> DataFrame:
    """Return the latest valid price for each product and competitor."""
    return deduplicate_by_key(prepare_quote_versions(raw), QUOTE_KEY, QUOTE_PRECEDENCE)


def is_suspect(quote_col: str, our_price_col: str, policy: Policy) -> Column:
    """Check whether a competitor's price is implausibly far below ours, in decimal arithmetic."""
    return coalesce(
        col(quote_col) < col(our_price_col) * policy.suspect_ratio, lit(False)
    )


def enrich_quotes(quotes: DataFrame, catalogue: DataFrame, policy: Policy) -> DataFrame:
    """Add our price and category (null for unregistered products) and a suspect flag to quotes.

    Quotes are already deduplicated by product and competitor, so the join key is not skewed.
    """
    our_prices = catalogue.select("id_produto", "preco_atual", "categoria")
    suspect_flag = is_suspect("preco_concorrente", "preco_atual", policy)
    return quotes.join(our_prices, "id_produto", "left").withColumn(
        "preco_suspeito", suspect_flag
    )
