"""Format result rows as answer text and define their sort order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
)

from balcao.functions.columns import ColumnOrName
from balcao.functions.money import format_brazilian_number, format_brl
from balcao.operators.ranking import top_n_per_group
from balcao.questions.reading import ParsedQuestion
from balcao.reports.filters import channel_label, class_label
from balcao.vocabulary import TOTAL

METRIC_TYPE = "decimal(22,2)"
# The largest row limit that Spark accepts.
MAX_ROWS = 2**31 - 1
# The display name column for each id column.
NAME_COLUMN_BY_ID = {"id_produto": "nome_produto", "id_cliente": "nome_cliente"}

# Labels for monetary metrics. All other metrics are counts.
_AMOUNT_LABELS = {
    "por_dia": "média por dia",
    "receita": "receita",
    "ticket": "ticket médio",
}
_LABEL_FORMATTERS = {"canal_venda": channel_label, "classificacao_preco": class_label}


class Answer(NamedTuple):
    """The queried table's name and the answer rows: `resposta`, `chave`, `valor` and `ordem`."""

    table: str
    lines: DataFrame


def format_phrase(template: str, value: ColumnOrName) -> Column:
    """Substitute `value` into `template`, returning null if the value is null."""
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), value, lit(suffix))


def figure(name: str) -> Column:
    """Format a metric column as a phrase, such as "receita de R$ 10,00" or "3 vendas"."""
    if name in _AMOUNT_LABELS:
        return format_phrase(f"{_AMOUNT_LABELS[name]} de {{}}", format_brl(name))
    return format_phrase(f"{{}} {name}", format_brazilian_number(name, 0))


def with_name_columns(dimensions: Sequence[str]) -> list[str]:
    """Return the dimensions with each id column preceded by its display name column."""
    return [
        column
        for name in dimensions
        for column in (NAME_COLUMN_BY_ID.get(name), name)
        if column
    ]


def format_answer_lines(
    df: DataFrame, question: ParsedQuestion, sort_metric: str, *phrases: Column
) -> DataFrame:
    """Format each row as an answer line: its dimension labels followed by `phrases`.

    Unranked dates and hours sort chronologically, and everything else by `sort_metric`. Only
    rankings are truncated, to the requested limit.
    """
    dimensions = question.dimensions
    ranking = question.ranking
    display_columns = (
        _LABEL_FORMATTERS[name]() if name in _LABEL_FORMATTERS else col(name)
        for name in with_name_columns(dimensions)
    )
    labels = [
        coalesce(column.cast("string"), lit("desconhecido"))
        for column in display_columns
    ]
    row_label = concat_ws(" / ", *labels) if labels else lit(TOTAL)
    keys = (lpad(name, 2, "0") if name == "hora" else col(name) for name in dimensions)
    metric_value = col(sort_metric).cast(METRIC_TYPE)
    sort_key = metric_value if ranking and ranking.from_the_bottom else -metric_value
    if not ranking and dimensions[:1] in (("data",), ("hora",)):
        sort_key = lit(0).cast(METRIC_TYPE)

    columns = {
        "resposta": concat_ws(": ", row_label, concat_ws("; ", *phrases)),
        "chave": concat_ws(
            " / ", *(coalesce(key.cast("string"), lit("")) for key in keys)
        ),
        "valor": metric_value,
        "ordem": sort_key,
    }
    lines_df = df.withColumns(columns)
    sort_order = [asc_nulls_last("ordem"), "chave"]
    if ranking and ranking.within:
        lines_df = top_n_per_group(
            lines_df, ranking.within, sort_order, ranking.places, "lugar"
        )
    elif ranking and ranking.places <= MAX_ROWS:
        lines_df = lines_df.orderBy(*sort_order).limit(ranking.places)
    return lines_df.select(*columns)
