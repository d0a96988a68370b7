"""Spark catalog views that let dashboards and other SQL clients query tables by name."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from balcao.functions.columns import quoted


def create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    folder: str | None,
    schema: StructType,
    comment: str | None,
) -> None:
    """Create or replace a view over a Parquet folder, including table and column comments.

    The view is empty if no folder is given. Readers see a replaced view immediately, without
    needing a refresh.
    """
    if folder:
        query = f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(folder)}"
    else:
        null_cols = (
            f"NULL::{field.dataType.simpleString()} AS {quoted(field.name)}"
            for field in schema
        )
        query = f"SELECT {', '.join(null_cols)} WHERE FALSE"
    # Use named parameter markers: Spark binds positional ones out of order in this statement.
    column_defs = []
    comments = {"on_table": comment or ""}
    for index, column in enumerate(schema):
        column_defs.append(f"{quoted(column.name)} COMMENT :on_{index}")
        comments[f"on_{index}"] = column.metadata.get("comment", "")
    create_clause = f"CREATE OR REPLACE VIEW {view_name} ({', '.join(column_defs)}) COMMENT :on_table"
    spark.sql(f"{create_clause} AS {query}", comments)
