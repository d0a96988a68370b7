import pytest
from pyspark.sql.types import LongType, StringType

from balcao.operators.schemas import (
    SchemaError,
    conform_to_schema,
    build_schema,
    flatten_structs,
)

DECLARED_SCHEMA = build_schema(
    id=(LongType(), "The key."), name=(StringType(), "What it is called.")
)


def test_conform_to_schema_applies_column_order_types_and_comments(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT 'a' AS name, TRUE AS extra, 1 AS id"), DECLARED_SCHEMA
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert conformed_df.schema["id"].metadata == {"comment": "The key."}


def test_conform_to_schema_raises_on_missing_column(spark):
    with pytest.raises(SchemaError, match="name"):
        conform_to_schema(spark.range(1), DECLARED_SCHEMA)


def test_structs_are_flattened_at_any_depth(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('c', named_struct('d', 2)) AS outer, "
        "CAST(NULL AS STRUCT<e: INT>) AS absent"
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "a.b": 1,
        "outer_c_d": 2,
        "absent_e": None,
    }


def test_flatten_structs_raises_on_column_name_collision(spark):
    with pytest.raises(SchemaError, match="a_b"):
        flatten_structs(spark.sql("SELECT 1 AS a_b, named_struct('b', 2) AS a"))
