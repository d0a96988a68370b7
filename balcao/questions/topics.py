"""Query builders for sales, pricing and data quality questions."""

from collections.abc import Collection, Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, nullif, when

from balcao.functions.dates import in_period
from balcao.functions.labels import first_matching_label, position_in
from balcao.functions.money import format_brazilian_number, format_brl, percent, total
from balcao.functions.text import concat_distinct
from balcao.operators.measures import Grain, Measure
from balcao.operators.ranking import row_number_over, top_n
from balcao.plans import gold, silver
from balcao.plans.declarations import (
    CUSTOMER_SEGMENTS,
    PRICE_POSITION,
    PRODUCT_SALES,
    PRODUCTS,
    SALES_WIDE,
    QUALITY_SCOREBOARD,
    SALES_BY_TIME_CHANNEL,
    Declaration,
)
from balcao.plans.tables import Tables
from balcao.policy import Period
from balcao.questions.reading import (
    COUNT_METRIC_BY_ID,
    ColumnFilter,
    ParsedQuestion,
    UnanswerableError,
)
from balcao.questions.sentences import (
    METRIC_TYPE,
    MAX_ROWS,
    Answer,
    format_phrase,
    figure,
    with_name_columns,
    format_answer_lines,
)
from balcao.reports import measures, pricing
from balcao.vocabulary import CONFIRMED, TO_CONFIRM, TOTAL

_QUALITY_COLUMNS = {"regra", "severidade", "tabela"}
_PRICE_COLUMNS = {"classificacao_preco", "possui_preco_suspeito", "lado_do_mercado"}
_PRODUCT_COLUMNS = {"id_produto", *gold.PRODUCT_ATTRIBUTES}

_SALES_MEASURES = {
    "receita": measures.REVENUE_OR_ZERO,
    "vendas": measures.SALES,
    "itens": measures.UNITS_OR_ZERO,
    "ticket": measures.TICKET,
    "clientes": measures.CUSTOMERS,
    "compradores": measures.BUYERS,
    "produtos": measures.PRODUCTS,
    "por_dia": measures.REVENUE_PER_DAY,
    "dias": measures.DAYS,
}


class _SourceTable(NamedTuple):
    table: Declaration
    grain: Grain


# Sales source tables, ordered from most to least aggregated.
_SOURCE_TABLES = (
    _SourceTable(SALES_BY_TIME_CHANNEL, measures.PER_HOUR),
    _SourceTable(PRODUCT_SALES, measures.PER_PRODUCT),
    _SourceTable(CUSTOMER_SEGMENTS, measures.PER_CUSTOMER),
    _SourceTable(SALES_WIDE, measures.PER_SALE),
)
_DIMENSION_SOURCES = {"id_produto": _SOURCE_TABLES[1], "id_cliente": _SOURCE_TABLES[2]}


def answer_question(tables: Tables, reading: ParsedQuestion) -> Answer:
    """Route a parsed question to the query for its topic and return the answer.

    Raises:
        UnanswerableError: No table supports the requested combination of columns and metrics.
    """
    if (
        reading.about_quality
        or reading.columns & _QUALITY_COLUMNS
        or "regras" in reading.figures
    ):
        return _answer_quality_question(tables, reading)
    if reading.columns & _PRICE_COLUMNS:
        return _answer_price_question(tables, reading)
    return _answer_sales_question(tables, reading)


def _require_supported(is_supported: object, reading: ParsedQuestion) -> None:
    if not is_supported:
        requested = ", ".join([*reading.figures, *reading.notes])
        raise UnanswerableError(
            "cruzamento indisponível", f"Nenhuma tabela responde a: {requested}."
        )


def _supports_question(
    reading: ParsedQuestion, columns: Collection[str], metrics: Collection[str]
) -> bool:
    return (
        reading.columns <= {*columns}
        and {*reading.figures} <= {*metrics}
        and not reading.idle
    )


def _apply_filters(df: DataFrame, filters: Iterable[ColumnFilter]) -> DataFrame:
    for column, values, negated in filters:
        if isinstance(values, Period):
            condition = in_period(column, values)
        else:
            condition = col(column).cast("string").isin(*values)
        df = df.filter(~condition if negated else condition)
    return df


def _filter_top_ranked(
    df: DataFrame, tables: Tables, reading: ParsedQuestion
) -> DataFrame:
    """Keep rows for the top N products or customers by unfiltered revenue, if requested."""
    if not reading.leaders:
        return df
    key, count = reading.leaders
    totals = tables.product_totals if key == "id_produto" else tables.customer_totals
    top_ranked = top_n(
        totals, gold.order_by_revenue(key), min(count, MAX_ROWS), "place"
    )
    return df.join(top_ranked.select(key), key, "left_semi")


def _all_product_totals(tables: Tables) -> DataFrame:
    """Return sales totals for every catalogue product, with zeros for unsold products."""
    metric_columns = ["total_vendas", "itens_vendidos", "receita"]
    sales_totals = tables.product_totals.select("id_produto", *metric_columns)
    catalogue = gold.label_unregistered(tables.catalogue)
    return catalogue.join(sales_totals, "id_produto", "left").fillna(0, metric_columns)


def _resolve_measure(name: str, grain: Grain) -> Measure:
    """Look up a measure by name. At sale grain, the customer count can only include buyers."""
    if name == "clientes" and grain is measures.PER_SALE:
        return measures.BUYERS
    return _SALES_MEASURES[name]


def _find_entities_without_sales(
    tables: Tables, reading: ParsedQuestion
) -> tuple[_SourceTable, DataFrame]:
    """Find registered products or customers with no sales matching the question's other filters."""
    key = reading.idle
    source = _DIMENSION_SOURCES[reading.idle]
    source_columns = {*source.table.schema.names}
    counts_only = {*reading.figures} <= {COUNT_METRIC_BY_ID[key]}
    _require_supported(
        counts_only and replace(reading, choices=()).columns <= source_columns, reading
    )
    df = _all_product_totals(tables) if key == "id_produto" else tables.customer_totals
    df = _apply_filters(df, (f for f in reading.choices if f.column in source_columns))
    if sales_filters := [f for f in reading.choices if f.column not in source_columns]:
        active_keys = (
            _apply_filters(tables.sales_wide, sales_filters).select(key).distinct()
        )
        return source, df.join(active_keys, key, "left_anti")
    return source, df.filter(
        "total_vendas = 0" if key == "id_produto" else "total_compras = 0"
    )


def _select_sales_source(
    tables: Tables, reading: ParsedQuestion
) -> tuple[_SourceTable, DataFrame]:
    """Select and filter the most aggregated table supporting the requested columns and metrics."""
    source = next(
        source
        for source in _SOURCE_TABLES
        if reading.columns <= {*source.table.schema.names}
        and not any(
            source.grain.objection(_resolve_measure(n, source.grain))
            for n in reading.figures
        )
    )
    counts_only = {*reading.figures} <= {"produtos"} and (
        reading.figures or not reading.ranking
    )
    if source.table is SALES_BY_TIME_CHANNEL:
        df = tables.time_channel
    elif source.table is PRODUCT_SALES:
        df = tables.product_totals
        if counts_only and not (reading.about_sales or reading.leaders):
            source, df = source._replace(table=PRODUCTS), _all_product_totals(tables)
    elif source.table is CUSTOMER_SEGMENTS:
        buyers_only = reading.about_sales and "id_cliente" in reading.dimensions
        df = tables.customer_totals.filter(col("total_compras") >= int(buyers_only))
    else:
        df = tables.sales_wide
    return source, _apply_filters(df, reading.choices)


def _answer_sales_question(tables: Tables, reading: ParsedQuestion) -> Answer:
    """Aggregate requested and default sales metrics using the question's dimensions and filters."""
    requested, dimensions = reading.figures, reading.dimensions
    _require_supported(
        {*requested} <= ({"receita"} if reading.share else {*_SALES_MEASURES}), reading
    )
    (table, grain), df = (
        _find_entities_without_sales if reading.idle else _select_sales_source
    )(tables, reading)

    default_metrics = ["receita", "vendas", "itens", "ticket"]
    if "id_cliente" not in dimensions and "compradores" not in requested:
        default_metrics.append("clientes")
    if "dia_semana" in dimensions:
        # Some weekdays occur more often than others in a period, so compare daily averages.
        default_metrics = ["por_dia", "dias", *default_metrics]
        requested = [name for name in requested if name != "receita"]
    metrics = {
        name: _resolve_measure(name, grain) for name in (*requested, *default_metrics)
    }
    metrics = {
        name: measure
        for name, measure in metrics.items()
        if not grain.objection(measure)
    }

    df = _filter_top_ranked(df, tables, reading)
    aggregated = grain.evaluate(df, *with_name_columns(dimensions), **metrics)
    phrases = [figure(name) for name in metrics]
    if dimensions == ("dia_semana",):
        aggregated = aggregated.withColumn(
            "by_total", row_number_over(gold.order_by_revenue("dia_semana"))
        )
        phrases.append(when(col("by_total") == 1, "maior receita total"))
    if reading.share:
        date_filters = (f for f in reading.choices if f.column == "data")
        total_revenue = (
            _apply_filters(tables.time_channel, date_filters)
            .agg(total("receita"))
            .scalar()
        )
        phrases.append(
            format_phrase(
                "{}% da receita",
                format_brazilian_number(percent("receita", total_revenue, 1), 1),
            )
        )
    return Answer(
        table.name,
        format_answer_lines(aggregated, reading, next(iter(metrics)), *phrases),
    )


def _side_of_market(gap_column: str) -> Column:
    return first_matching_label(
        [(col(gap_column) > 0, "acima"), (col(gap_column) < 0, "abaixo")], "igual"
    )


def _monitored_products(tables: Tables) -> DataFrame:
    """Return the price position table with the derived columns that questions filter on."""
    derived_columns = {
        "faixa_preco": silver.price_tier("nosso_preco", tables.policy),
        "lado_do_mercado": _side_of_market("diferenca_pct_vs_media"),
    }
    return gold.label_unregistered(tables.price_position.withColumns(derived_columns))


def _answer_price_question(tables: Tables, reading: ParsedQuestion) -> Answer:
    """Answer with a list, count or group comparison of the matching monitored products."""
    is_supported = _supports_question(
        reading, _PRICE_COLUMNS | _PRODUCT_COLUMNS, ("produtos", "receita")
    )
    _require_supported(is_supported and not reading.share, reading)
    products = _filter_top_ranked(_monitored_products(tables), tables, reading)
    market_filters = [f for f in reading.choices if f.column == "lado_do_mercado"]
    needs_totals = reading.figures or reading.about_sales
    if "id_produto" in reading.dimensions or not (reading.dimensions or needs_totals):
        lines = _format_price_list(_apply_filters(products, reading.choices), reading)
    elif market_filters and not needs_totals:
        other_filters = (f for f in reading.choices if f not in market_filters)
        lines = _format_group_gaps(
            _apply_filters(products, other_filters), reading, market_filters
        )
    else:
        lines = _format_price_counts(_apply_filters(products, reading.choices), reading)
    return Answer(PRICE_POSITION.name, lines)


def _format_price_list(products: DataFrame, reading: ParsedQuestion) -> DataFrame:
    return format_answer_lines(
        products,
        replace(reading, dimensions=reading.dimensions or ("id_produto",)),
        "receita",
        format_phrase("nosso preço de {}", format_brl("nosso_preco")),
        format_phrase("média do mercado de {}", format_brl("preco_medio_concorrentes")),
        figure("receita"),
        pricing.confirmation_status(),
    )


def _format_group_gaps(
    products: DataFrame, reading: ParsedQuestion, market_filters: Iterable[ColumnFilter]
) -> DataFrame:
    """Format the groups whose confirmed prices average above or below the market, as requested."""
    groups = measures.PER_MONITORED_PRODUCT.evaluate(
        products,
        *reading.dimensions,
        gap=measures.CONFIRMED_MARKET_GAP,
        suspeitos=measures.SUSPECT_PRODUCTS,
    )
    derived_columns = {
        "lado_do_mercado": _side_of_market("gap"),
        "points": 100 * F.abs("gap"),
    }
    return format_answer_lines(
        _apply_filters(groups.withColumns(derived_columns), market_filters),
        reading,
        "points",
        format_string(
            "%s%% %s do mercado",
            format_brazilian_number("points", 2),
            "lado_do_mercado",
        ),
        format_phrase(
            "{} produtos a confirmar ficaram de fora",
            format_brazilian_number("suspeitos", 0),
        ),
    )


def _format_price_counts(products: DataFrame, reading: ParsedQuestion) -> DataFrame:
    """Format product counts, separating confirmed products from those with a suspect quote."""
    primary_metric = next(
        iter(reading.figures), "receita" if reading.about_sales else "produtos"
    )
    if not reading.dimensions:
        counts = pricing.count_by_confirmation_status(products)
        phrases = figure("produtos"), figure("receita"), nullif("categorias", lit(""))
        lines = format_answer_lines(
            counts, replace(reading, dimensions=("situacao",)), primary_metric, *phrases
        )
        order = position_in("chave", (CONFIRMED, TO_CONFIRM, TOTAL))
        return lines.withColumn("ordem", order.cast(METRIC_TYPE))
    suspect_category = when(col("possui_preco_suspeito"), col("categoria"))
    counts = measures.PER_MONITORED_PRODUCT.evaluate(
        products,
        *reading.dimensions,
        produtos=measures.PRODUCTS,
        confirmados=measures.CONFIRMED_PRODUCTS,
        suspeitos=measures.SUSPECT_PRODUCTS,
        receita=measures.REVENUE_OR_ZERO,
        categorias=Measure(
            [], lambda: nullif(concat_distinct(suspect_category), lit(""))
        ),
    )
    phrases = map(figure, ("produtos", "confirmados", "suspeitos", "receita"))
    return format_answer_lines(
        counts,
        reading,
        primary_metric,
        *phrases,
        format_phrase("Suspeitos: {}", "categorias"),
    )


def _answer_quality_question(tables: Tables, reading: ParsedQuestion) -> Answer:
    """Answer from the data quality scoreboard, so issue counts are always consistent with it."""
    has_rule_filter = any(f.column == "regra" for f in reading.choices)
    supported_metrics = (
        reading.figures if has_rule_filter else ("linhas", "receita", "regras")
    )
    _require_supported(
        _supports_question(reading, _QUALITY_COLUMNS, supported_metrics), reading
    )
    if has_rule_filter or not reading.figures:
        reading = replace(
            reading, dimensions=tuple(dict.fromkeys([*reading.dimensions, "regra"]))
        )
    grouped_issues = _apply_filters(tables.scoreboard, reading.choices).groupBy(
        *reading.dimensions
    )
    summary = grouped_issues.agg(
        F.count("*").alias("regras"),
        coalesce(F.sum("linhas_afetadas"), lit(0)).alias("linhas"),
        F.sum("receita_afetada").alias("receita"),
        concat_distinct("severidade").alias("severidades"),
        concat_distinct("tabela").alias("tabelas"),
    )
    total_revenue = tables.time_channel.agg(total("receita")).scalar()
    phrases = [
        format_phrase("{} casos", format_brazilian_number("linhas", 0)),
        format_phrase("{}, que continuam na receita total", format_brl("receita")),
        format_phrase(
            "{}% dela", format_brazilian_number(percent("receita", total_revenue, 2), 2)
        ),
        *(
            ["severidades", "tabelas"]
            if "regra" in reading.dimensions
            else [figure("regras")]
        ),
    ]
    primary_metric = next(
        (name for name in reading.figures if name in summary.columns), "linhas"
    )
    return Answer(
        QUALITY_SCOREBOARD.name,
        format_answer_lines(summary, reading, primary_metric, *phrases),
    )
