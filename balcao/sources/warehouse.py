"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place exposes readers to partial data, and a job that fails mid-write
leaves the table incomplete. Instead, Spark always writes to a new directory, and a small numbered
manifest then lists the directories that make up the table:

    <root>/<environment>/<layer>/<table>/data/<id>/part-*.parquet
    <root>/<environment>/<layer>/<table>/versions/00000001.json

The latest manifest defines the table, and nothing is ever deleted. Run one writer per table.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from balcao.files import FileSystemClient
from balcao.operators.changes import SIGN_COLUMN
from balcao.operators.dedupe import deduplicate_by_key
from balcao.operators.joins import join_in_buckets, join_on_key
from balcao.operators.schemas import conform_to_schema
from balcao.scratch import create_scratch_folder
from balcao.session import freeing_shuffles
from balcao.sources.catalog import create_or_replace_view
from balcao.sources.layouts import DEFAULT_LAYOUT, Layout

LAYERS = ("bronze", "silver", "gold")

_VERSION_COLUMN = "_versao"
TableProperties = Mapping[str, Any]


class MissingTableError(LookupError):
    """The table has never been published."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table.

    Attributes:
        number: Version number, starting at 1.
        schema: Table schema, including column comments.
        folders: Base data directories. The first changes only when the table is replaced.
        layout: File layout shared by all directories.
        change_sets: Directories of upserts to the base data, oldest first.
        key: Primary key columns.
        comment: Table description.
        notes: Properties set by the writing job, such as its run ID or progress.
    """

    number: int
    schema: StructType
    folders: Sequence[str]
    layout: Layout = DEFAULT_LAYOUT
    change_sets: Sequence[str] = ()
    key: Sequence[str] = ()
    comment: str | None = None
    notes: TableProperties = field(default_factory=dict)

    def to_json(self) -> str:
        nested_fields = {"schema": self.schema.jsonValue(), "layout": vars(self.layout)}
        return json.dumps(vars(self) | nested_fields, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        manifest = json.loads(text)
        kwargs = {
            attribute.name: manifest[attribute.name]
            for attribute in dataclasses.fields(cls)
        }
        schema = StructType.fromJson(kwargs.pop("schema"))
        layout = Layout(**kwargs.pop("layout"))
        return cls(schema=schema, layout=layout, **kwargs)

    def followed_by(
        self, notes: TableProperties | None = None, **overrides: Any
    ) -> TableVersion:
        """Return the next version, with `overrides` applied and `notes` merged in."""
        notes = {**self.notes, **(notes or {})}
        return dataclasses.replace(
            self, number=self.number + 1, notes=notes, **overrides
        )

    @property
    def change_schema(self) -> StructType:
        control_fields = [
            StructField(SIGN_COLUMN, IntegerType()),
            StructField(_VERSION_COLUMN, IntegerType()),
        ]
        return StructType([*self.schema, *control_fields])


class Warehouse:
    """The tables of one environment, accessed as `warehouse["gold.vendas_temporais"]`.

    Unless `views` is False, publishing a gold table also registers it as the view
    `<environment>_gold.<table>` in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        views: bool = True,
    ) -> None:
        if not environment.isidentifier():
            raise ValueError(f"environment must be a plain name, not {environment!r}")
        self.spark = spark
        self.environment = environment
        self.views = views
        self.files = FileSystemClient(spark, root)
        self.root = self.files.absolute(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, application-scoped warehouse that registers no catalog views."""
        return cls(spark, create_scratch_folder(spark), views=False)

    def path(self, *parts: str) -> str:
        """Build a path under this environment's directory."""
        return "/".join([self.root, self.environment, *parts])

    def create_layers(self) -> None:
        """Create the bronze, silver and gold namespaces if they are missing."""
        for layer in LAYERS:
            self.files.make_folder(self.path(layer))

    def __getitem__(self, name: str) -> Table:
        return Table(self, name)


class Table:
    """A handle to a warehouse table, which may not exist yet."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        parts = name.split(".")
        if len(parts) != 2 or not all(part.isidentifier() for part in parts):
            raise ValueError(f"a table is named layer.table, not {name!r}")
        self.name = name
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._files = warehouse.files
        self._home = warehouse.path(*parts)
        self._is_gold = parts[0] == "gold"

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if the table does not exist."""
        manifest_path = self._files.last_match(f"{self._home}/versions/*.json")
        return (
            TableVersion.from_json(self._files.read(manifest_path))
            if manifest_path
            else None
        )

    def require(self) -> TableVersion:
        """Return the current version, or raise `MissingTableError` if there is none."""
        if (version := self.current()) is None:
            raise MissingTableError(
                f"{self.name} has not been published in {self._home}"
            )
        return version

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect it."""
        version = version or self.require()
        base_df = self._open(version, version.folders, version.schema)
        if not version.change_sets:
            return base_df
        latest_df = changes_df = self._open(
            version, version.change_sets, version.change_schema
        )
        if len(version.change_sets) > 1:
            latest_df = deduplicate_by_key(
                changes_df, version.key, [_VERSION_COLUMN, SIGN_COLUMN]
            )
        upserts_df = latest_df.filter(col(SIGN_COLUMN) == 1).drop(
            SIGN_COLUMN, _VERSION_COLUMN
        )
        join_fn = join_in_buckets if version.layout.bucket_by else join_on_key
        unchanged_df = join_fn(
            base_df, changes_df.select(*version.key), version.key, "left_anti"
        )
        return unchanged_df.select(*version.schema.names).unionByName(upserts_df)

    def latest_changes(self, version: TableVersion, count: int = 1) -> DataFrame:
        """Read the last `count` change sets of the given version."""
        folders = version.change_sets[-count:]
        return self._open(version, folders, version.change_schema).drop(_VERSION_COLUMN)

    def latest_addition(self) -> DataFrame:
        """Read the most recently appended rows."""
        version = self.require()
        return self._open(version, version.folders[-1:], version.schema)

    def stage(
        self,
        rows: DataFrame,
        *,
        key: Sequence[str] = (),
        layout: Layout = DEFAULT_LAYOUT,
        comment: str | None = None,
        notes: TableProperties | None = None,
    ) -> TableVersion:
        """Write a version with new data and schema, invisible to readers until published."""
        current = self.current()
        layout = layout.sized_for(rows)
        return TableVersion(
            current.number + 1 if current else 1,
            schema=rows.schema.toNullable(),
            folders=[self._write(rows, layout)],
            layout=layout,
            key=key,
            comment=comment,
            notes=notes or {},
        )

    def publish(self, version: TableVersion) -> TableVersion:
        """Commit a staged version, making it visible to readers.

        Raises:
            FileExistsError: Another version was published since this one was staged.
        """
        if self._is_gold and (version.change_sets or len(version.folders) > 1):
            raise ValueError(
                f"{self.name} is read by name, so it can only be replaced whole"
            )
        self._files.create(
            f"{self._home}/versions/{version.number:08d}.json", version.to_json()
        )
        self.expose(version)
        return version

    def expose(self, version: TableVersion) -> None:
        """Point a gold table's catalog view at this version. Called automatically by `publish`."""
        if not (self._is_gold and self._warehouse.views):
            return
        environment = self._warehouse.environment
        location = self._warehouse.path("catalog")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {environment}_gold LOCATION ?", [location]
        )
        # An empty partitioned table has no files to infer the schema from.
        has_files = not version.layout.partition_by or self.read(version).inputFiles()
        data_path = f"{self._home}/data/{version.folders[0]}" if has_files else None
        view_name = f"{environment}_{self.name}"
        create_or_replace_view(
            self.spark, view_name, data_path, version.schema, version.comment
        )

    def replace(self, rows: DataFrame, **options: Any) -> Table:
        """Overwrite the table by staging with `options` and publishing. Return self for chaining."""
        self.publish(self.stage(rows, **options))
        return self

    def append(
        self, rows: DataFrame, notes: TableProperties | None = None
    ) -> TableVersion:
        """Append rows to an unkeyed, unpartitioned table, creating it if needed."""
        current = self.current()
        if current is None:
            return self.publish(self.stage(rows, notes=notes))
        if current.key or current.layout.partition_by:
            raise ValueError(
                f"{self.name} has a key or partitions, and cannot be appended to"
            )
        folder = self._write(conform_to_schema(rows, current.schema), current.layout)
        return self.publish(
            current.followed_by(notes, folders=[*current.folders, folder])
        )

    def apply(
        self, changes_df: DataFrame, notes: TableProperties | None = None
    ) -> TableVersion:
        """Upsert a change set. Only the changed rows are written, using the table's bucketing."""
        current = self.require()
        if not current.key:
            raise ValueError(f"{self.name} has no key by which to change its rows")
        versioned_df = changes_df.withColumn(_VERSION_COLUMN, lit(current.number))
        folder = self._write(
            conform_to_schema(versioned_df, current.change_schema), current.layout
        )
        return self.publish(
            current.followed_by(notes, change_sets=[*current.change_sets, folder])
        )

    def _write(self, rows: DataFrame, layout: Layout) -> str:
        folder = uuid.uuid4().hex
        with freeing_shuffles(rows.sparkSession):
            layout.write(rows, f"{self._home}/data/{folder}")
        return folder

    def _open(
        self, version: TableVersion, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        return version.layout.read(self.spark, f"{self._home}/data", folders, schema)
