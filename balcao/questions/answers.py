"""Answer a batch of questions concurrently, giving a reason for any that are rejected."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    inline,
    lit,
    struct,
)

from balcao.concurrency import job_pool
from balcao.functions.columns import explode_records
from balcao.jobs.refresh import TableRefresher
from balcao.operators.frames import create_literal_df, union_all
from balcao.operators.ranking import RangeSortedFrame
from balcao.plans.declarations import SALES_WIDE
from balcao.plans.tables import Source, Tables
from balcao.questions import topics, wording
from balcao.questions.reading import Name, UnanswerableError, parse_question
from balcao.questions.sentences import METRIC_TYPE
from balcao.scratch import materialize
from balcao.sources.warehouse import Warehouse

_MAX_CONCURRENT_QUESTIONS = 8
_ANSWER_LINE_SCHEMA = (
    f"resposta string, chave string, valor {METRIC_TYPE}, ordem {METRIC_TYPE}"
)
_ANSWER_HEADER_SCHEMA = (
    "id_pergunta bigint, pergunta string, situacao string, interpretacao string"
)


def find_mentioned_names(tables: Tables, questions: Sequence[str]) -> list[Name]:
    """Find the products, categories, brands and states in the questions by normalized text.

    Only names that occur in the questions are collected to the driver, whatever the catalogue size.
    """

    def extract_candidates(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
        records = (
            {"column": lit(c), "value": c, "wording": text_col}
            for c, text_col in column_pairs
        )
        return df.select(explode_records(records))

    product_column_pairs = (
        (column, column) for column in ("nome_produto", "categoria", "marca")
    )
    candidates_df = union_all(
        [
            extract_candidates(tables.catalogue, *product_column_pairs),
            extract_candidates(
                tables.customer_regions, ("estado", "nome_estado"), ("estado", "estado")
            ),
        ]
    )
    normalized_questions = lit(f" {wording.plain(' '.join(questions))} ")
    matched_df = (
        candidates_df.withColumn(
            "wording", wording.normalize_text_column(col("wording"))
        )
        .filter(normalized_questions.contains(concat(lit(" "), "wording", lit(" "))))
        .filter("wording <> ''")
    )
    return sorted(Name(*row) for row in matched_df.distinct().collect())


def _materialize_gold(spark: SparkSession, tables: Tables) -> Tables:
    """Materialize the gold tables if they are not already stored, since many questions reuse them."""
    if tables.stored(SALES_WIDE.name) is not None:
        return tables
    warehouse = Warehouse.scratch(spark)
    TableRefresher(warehouse, tables).build_all()
    return Tables.from_warehouse(warehouse, tables.policy)


def _build_answer_rows(
    spark: SparkSession,
    tables: Tables,
    names: Sequence[Name],
    number: int,
    text: str | None,
) -> DataFrame:
    """Return one answer's materialized rows, or a single message row if empty or rejected."""
    try:
        parsed_question = parse_question(text, names, tables.policy)
        table_name, lines_df = topics.answer_question(tables, parsed_question)
    except UnanswerableError as error:
        outcome = "RECUSADA", error.reason
        lines_df = create_literal_df(
            spark, _ANSWER_LINE_SCHEMA, [(str(error), None, None, None)]
        )
    else:
        outcome = "RESPONDIDA", ", ".join([table_name, *parsed_question.notes])
        lines_df = materialize(lines_df)
        if lines_df.isEmpty():
            lines_df = create_literal_df(
                spark, _ANSWER_LINE_SCHEMA, [("Nenhum resultado.", None, None, None)]
            )
    header = struct(*map(lit, (number, text, *outcome))).cast(
        f"struct<{_ANSWER_HEADER_SCHEMA}>"
    )
    return lines_df.select(inline(array(header)), "*")


def free_text_question_answers(
    spark: SparkSession, source: Source, questions: Sequence[str | None] | None = None
) -> DataFrame:
    """Answer each question from the gold tables, or explain why it cannot be answered.

    Uses `questions`, numbered from 1, or the `perguntas` export if omitted. Each answer has one row
    per `posicao`. Along with the answer text, each row holds the ids or dimension values it refers
    to in `chave` and its primary metric in `valor`.
    """
    tables = Tables.of(spark, source)
    question_rows = (
        tables.raw("perguntas").collect()
        if questions is None
        else [*enumerate(questions, 1)]
    )
    tables = _materialize_gold(spark, tables)
    names = find_mentioned_names(tables, [text for _, text in question_rows if text])
    with job_pool(spark, _MAX_CONCURRENT_QUESTIONS) as submit:
        futures = [
            submit(partial(_build_answer_rows, spark, tables, names, *row))
            for row in question_rows
        ]

    empty_df = create_literal_df(
        spark, f"{_ANSWER_HEADER_SCHEMA}, {_ANSWER_LINE_SCHEMA}", []
    )
    lines_df = materialize(
        union_all([empty_df, *(future.result() for future in futures)])
    )
    sorted_frame = RangeSortedFrame.by(
        lines_df, ["id_pergunta", asc_nulls_last("ordem"), "chave"]
    )
    ranked_df = sorted_frame.rank("posicao", within=["id_pergunta"]).rows
    return ranked_df.select(
        *empty_df.columns[:4], "posicao", "resposta", "chave", "valor"
    )
