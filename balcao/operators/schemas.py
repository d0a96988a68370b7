"""Helpers for building, enforcing and flattening DataFrame schemas."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from balcao.functions.columns import quoted


class SchemaError(ValueError):
    """Raised when a DataFrame cannot be converted to the requested schema."""


def build_schema(**columns: tuple[DataType, str]) -> StructType:
    """Build a schema from `name=(type, comment)` entries."""
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, (dtype, comment) in columns.items()
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, in order, applying their types and comments."""
    existing_cols = set(df.columns)
    if missing := [name for name in schema.names if name not in existing_cols]:
        raise SchemaError(f"declared columns are missing: {', '.join(missing)}")
    return df.to(schema)


def _leaf_paths(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct fields into top-level columns named by their path."""
    paths = list(_leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaError(
            f"flattening gives the same name twice: {', '.join(duplicates)}"
        )
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)
