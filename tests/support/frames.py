"""Helpers for building small DataFrames and inspecting results and query plans."""

import contextlib
import io
from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dictionaries using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def evaluate(spark, expression, schema, rows):
    """Evaluate an expression on each row and return the values in input order."""
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def collect_multiset(rows, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*columns or "*").collect()))


def collect_by_key(rows, key, *columns):
    """Collect rows into a dictionary indexed by `key`, which must be unique.

    Values are scalars for a single column and tuples for multiple columns.
    """
    collected_rows = rows.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} repeats"
    return values_by_key


def get_physical_plan(rows):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        rows.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(rows):
    """Execute the DataFrame and return the number of records written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    rows.collect()
    return list(iter_shuffle_counts(rows._jdf.queryExecution().executedPlan()))
