"""Detection of likely duplicate products by fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    lower,
    when,
)

from balcao.operators.components import connected_components
from balcao.operators.joins import lookup
from balcao.operators.typos import find_one_edit_edges
from balcao.plans.tables import Source, Tables
from balcao.scratch import materialize


def _normalize_product_names(catalogue: DataFrame) -> DataFrame:
    """Lowercase brand and name, and combine them into a `spelling` key if both are non-empty."""
    brand = lower("marca")
    name = lower("nome_produto")
    spelling = when(
        (brand != "") & (name != ""), concat_ws(":", length(brand), brand, name)
    )
    return catalogue.select(
        "id_produto",
        brand.alias("brand"),
        name.alias("name"),
        spelling.alias("spelling"),
    )


def _cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster spellings linked by single edits, adding each cluster's minimum id and product count."""
    components = connected_components(
        find_one_edit_edges(spellings, "node", "brand", "name")
    )
    labeled_spellings = materialize(
        spellings.join(components, "node", "left").select(
            "spelling",
            "node",
            "products",
            coalesce("component", "node").alias("component"),
        )
    )
    clusters = labeled_spellings.groupBy("component").agg(
        F.min("node").alias("id_grupo"), F.sum("products").alias("tamanho")
    )
    return lookup(labeled_spellings, clusters, "component", spread_by=["node"])


def duplicate_product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group same-brand products whose names are equal or transitively linked by single edits.

    Matching is case-insensitive. Every product is returned with its group's minimum id and size.
    A product with no name or no brand forms a singleton group.
    """
    products = materialize(_normalize_product_names(Tables.of(spark, source).catalogue))
    # Collapse all products with the same spelling into a single graph node.
    spellings = materialize(
        products.filter(isnotnull("spelling"))
        .groupBy("spelling", "brand", "name")
        .agg(F.min("id_produto").alias("node"), count("*").alias("products"))
    )
    return lookup(
        products, _cluster_spellings(spellings), "spelling", spread_by=["id_produto"]
    ).select(
        "id_produto",
        coalesce("id_grupo", "id_produto").alias("id_grupo"),
        coalesce("tamanho", lit(1)).alias("tamanho"),
    )
