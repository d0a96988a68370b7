"""Uniform access to all tables, whether they are stored or derived from the raw exports."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession

from balcao.files import HIGH_COMPRESSION_CODEC
from balcao.operators.frames import fingerprint
from balcao.operators.joins import LookupJoin, bulk_lookup, lookup, lookup_in_place
from balcao.operators.schemas import flatten_structs
from balcao.plans import gold, silver
from balcao.plans.scoreboard import scoreboard
from balcao.policy import DEFAULT_POLICY, Policy
from balcao.scratch import lasting_scratch, materialize
from balcao.sources.exports import CONTROL_COLUMNS, read_as_sent, read_export
from balcao.sources.warehouse import Warehouse


def _cached_plan(derive: Callable[[Tables], DataFrame]) -> cached_property:
    """Cache a plan as a property. Its scratch data must outlive the step that first accesses it."""
    return cached_property(lasting_scratch()(derive))


def _materialized_as(
    table: str,
) -> Callable[[Callable[[Tables], DataFrame]], cached_property]:
    """Read `table`, if stored, instead of running the plan. It must have the plan's rows and columns."""

    def decorator(derive: Callable[[Tables], DataFrame]) -> cached_property:
        @wraps(derive)
        def read_or_derive(tables: Tables) -> DataFrame:
            stored = tables.stored(table)
            return derive(tables) if stored is None else stored

        return _cached_plan(read_or_derive)

    return decorator


class Tables:
    """The shop's tables as DataFrames.

    Several properties are narrower views of one table: `sale_lines` is `sales` without its flags,
    and `customer_totals` is `customer_segments` without its rank. In a warehouse both views read
    the same files. When derived from the exports, the narrower one avoids a join or a sort, so use
    the narrowest view that has the columns you need.

    Attributes:
        raw: Returns a raw export by name, such as "vendas".
        policy: The business thresholds.
        stored: Returns a silver or gold table by name, or None if it has to be derived.
        as_sent: Returns an export with its source schema. Defaults to `raw`.
        edition: Returns a version string that changes whenever an export does. Defaults to a
            fingerprint of the export.
    """

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        policy: Policy = DEFAULT_POLICY,
        stored: Callable[[str], DataFrame | None] = lambda name: None,
        *,
        as_sent: Callable[[str], DataFrame] | None = None,
        edition: Callable[[str], str] | None = None,
    ) -> None:
        self.raw = cache(raw)
        self.policy = policy
        self.stored = cache(stored)
        self.as_sent = as_sent or self.raw
        self.edition = cache(edition or (lambda name: fingerprint(self.raw(name))))

    @classmethod
    def from_exports(
        cls, spark: SparkSession, export_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> Tables:
        """Derive all tables from a directory of raw exports."""
        as_sent = partial(read_as_sent, spark, export_dir)
        return cls(partial(read_export, spark, export_dir), policy, as_sent=as_sent)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
    ) -> Tables:
        """Read all tables from a warehouse, pinning each to its version at first access."""
        source_names = {
            stored_name: name for name, stored_name in CONTROL_COLUMNS.items()
        }
        get_version = cache(lambda name: warehouse[f"bronze.{name}"].require())

        def read_raw(name: str) -> DataFrame:
            return (
                warehouse[f"bronze.{name}"]
                .read(get_version(name))
                .withColumnsRenamed(source_names)
            )

        def read_stored(name: str) -> DataFrame:
            return warehouse[name].read()

        return cls(
            read_raw,
            policy,
            read_stored,
            edition=lambda name: get_version(name).folders[0],
        )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Resolve the source of a report or job to a `Tables` instance."""
        if isinstance(source, Tables):
            return source
        if isinstance(source, Warehouse):
            return cls.from_warehouse(source)
        return cls.from_exports(spark, os.fspath(source))

    def built_on(self, stored: Mapping[str, DataFrame | None]) -> Tables:
        """Return a copy with the same raw data and policy, treating only these tables as stored."""
        return self._with_stored(stored.get)

    def with_sales_cleaned(self) -> Tables:
        """Return these tables with silver sales materialized, so repeated reads skip cleaning."""
        if self.stored("silver.vendas") is not None:
            return self
        materialized = {
            "silver.vendas": materialize(self.sales, HIGH_COMPRESSION_CODEC)
        }
        return self._with_stored(lambda name: materialized.get(name, self.stored(name)))

    def _with_stored(self, stored: Callable[[str], DataFrame | None]) -> Tables:
        return Tables(
            self.raw, self.policy, stored, as_sent=self.as_sent, edition=self.edition
        )

    @_materialized_as("silver.produtos")
    def catalogue(self) -> DataFrame:
        """One row per product, without the brand mismatch flag."""
        return silver.catalogue(self.raw("produtos"), self.policy)

    @_materialized_as("silver.produtos")
    def products(self) -> DataFrame:
        """One row per product."""
        return silver.flag_products(self.catalogue)

    @_cached_plan
    def located_customers(self) -> DataFrame:
        """Raw customers, including invalid rows, with the region needed for validation."""
        return silver.add_customer_location(
            self.raw("clientes"), flatten_structs(self.raw("estados"))
        )

    @_materialized_as("silver.clientes")
    def customers(self) -> DataFrame:
        """One row per customer."""
        return silver.customers(self.located_customers)

    @_materialized_as("silver.preco_competidores")
    def quotes(self) -> DataFrame:
        """One price per product and competitor, without the suspect flag."""
        return silver.quotes(self.raw("preco_competidores"))

    @_cached_plan
    def priced_quotes(self) -> DataFrame:
        """Flagged quotes enriched with our price and the product category."""
        return silver.enrich_quotes(self.quotes, self.catalogue, self.policy)

    @_materialized_as("silver.preco_competidores")
    def competitor_prices(self) -> DataFrame:
        """One price per product and competitor."""
        return self.priced_quotes.drop("preco_atual", "categoria")

    @_materialized_as("silver.vendas")
    def sale_profile(self) -> DataFrame:
        """The cheapest sales data to scan for skewed product and customer keys."""
        return self.raw("vendas")

    @_materialized_as("silver.vendas")
    def sale_lines(self) -> DataFrame:
        """One row per sale, without the catalogue flags."""
        return silver.sale_lines(self.raw("vendas"))

    @_materialized_as("silver.vendas")
    def sales(self) -> DataFrame:
        """One row per sale."""
        return silver.flag_sales(
            self.sale_lines, self.catalogue, profile=self.sale_profile
        )

    @_materialized_as("gold.vendas_temporais")
    def time_channel(self) -> DataFrame:
        """One row per date, hour and channel."""
        return gold.time_channel(self.sale_lines)

    @_materialized_as("gold.vendas_produtos")
    def product_labels(self) -> DataFrame:
        """Product attributes, covering at least every registered product that has sales."""
        return self.catalogue

    @_materialized_as("gold.vendas_produtos")
    def sold_per_product(self) -> DataFrame:
        """One row per sold product, with its totals only."""
        return gold.sold_per_product(self.sale_lines)

    @_materialized_as("gold.vendas_produtos")
    def product_totals(self) -> DataFrame:
        """One row per sold product, without the ranks."""
        return gold.product_totals(self.sale_lines, self.catalogue)

    @_materialized_as("gold.vendas_produtos")
    def product_sales(self) -> DataFrame:
        """One row per sold product."""
        return gold.rank_products(self.product_totals)

    @_materialized_as("gold.clientes_segmentacao")
    def customer_regions(self) -> DataFrame:
        """Each customer's name, state and region."""
        return self.customers.drop("nome_original", "pais", "data_cadastro")

    @_materialized_as("gold.clientes_segmentacao")
    def customer_totals(self) -> DataFrame:
        """Each customer's totals and segment, without the rank."""
        return gold.customer_totals(self.sale_lines, self.customer_regions, self.policy)

    @_materialized_as("gold.clientes_segmentacao")
    def customer_segments(self) -> DataFrame:
        """Each customer's totals, segment and rank."""
        return gold.rank_customers(self.customer_totals)

    @_materialized_as("gold.vendas_detalhadas")
    def reported_sales(self) -> DataFrame:
        """`sale_lines` as published in the gold layer, where a period filter prunes other dates."""
        return self.sale_lines

    def _with_product(self, sales: DataFrame, join: LookupJoin = lookup) -> DataFrame:
        """Add product attributes and, if not already present, the catalogue flags in one join."""
        profile = self.sale_profile
        if self.stored("silver.vendas") is not None:
            return gold.join_product_attributes(sales, self.catalogue, profile, join)
        return gold.label_unregistered(
            silver.flag_sales(
                sales, self.catalogue, gold.PRODUCT_ATTRIBUTES, profile, join
            )
        )

    @_materialized_as("gold.vendas_detalhadas")
    def sales_with_product(self) -> DataFrame:
        """Each sale with its flags and its product's attributes."""
        return self._with_product(self.sale_lines)

    @_materialized_as("gold.vendas_detalhadas")
    def sales_with_customer(self) -> DataFrame:
        """Each sale with its customer's attributes and segment."""
        return gold.join_customer_attributes(
            self.sale_lines, self.customer_totals, self.sale_profile
        )

    @_materialized_as("gold.vendas_detalhadas")
    def sales_wide(self) -> DataFrame:
        """Denormalized sales with flags, product and customer attributes, and segment.

        Revenue and calendar columns are recomputed after the joins to avoid shuffling them.
        """
        return self._with_product(self.sales_with_customer).withColumns(
            silver.derived_columns()
        )

    @property
    def sales_wide_in_full(self) -> DataFrame:
        """`sales_wide` optimized for jobs that read every row and column, such as a table write.

        It may depend on a scratch copy of the sales, so it is only valid during the current step.
        """
        if (stored := self.stored("gold.vendas_detalhadas")) is not None:
            return stored
        derived_cols = silver.derived_columns()
        join = bulk_lookup if self.stored("silver.vendas") is None else lookup_in_place
        sales = self.sale_lines.drop(*derived_cols)
        sales = gold.join_customer_attributes(
            sales, self.customer_totals, self.sale_profile, join
        )
        return self._with_product(sales, bulk_lookup).withColumns(derived_cols)

    @_materialized_as("gold.precos_competitividade")
    def price_comparison(self) -> DataFrame:
        """Competitor price comparison for each monitored product, without sales totals."""
        return gold.price_comparison(self.catalogue, self.quotes, self.policy).drop(
            "ultima_coleta"
        )

    @_materialized_as("gold.precos_competitividade")
    def price_position(self) -> DataFrame:
        """Competitor price comparison for each monitored product, with sales totals."""
        return gold.price_position(self.price_comparison, self.sold_per_product)

    @_materialized_as("gold.qualidade_dados")
    def scoreboard(self) -> DataFrame:
        """One row per non-blocking data quality issue."""
        return scoreboard(
            self.sales,
            self.competitor_prices,
            self.products,
            self.customers,
            self.policy,
        )


# Input accepted by reports and jobs: an export directory, a warehouse or a `Tables` instance.
Source = str | os.PathLike | Warehouse | Tables


def open_job(
    spark: SparkSession, source: Source, warehouse: Warehouse | None
) -> tuple[Tables, Warehouse]:
    """Return a job's input tables and target warehouse.

    If `warehouse` is None and the source is a warehouse, the source is also the target. If there
    is no warehouse at all, the job is a dry run and writes to a new scratch warehouse that exists
    for the lifetime of the application.
    """
    if warehouse is None:
        warehouse = (
            source if isinstance(source, Warehouse) else Warehouse.scratch(spark)
        )
    return Tables.of(spark, source), warehouse
