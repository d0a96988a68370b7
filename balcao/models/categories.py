"""Category prediction from product names, to fill in missing categories and flag likely errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from balcao.functions.money import fraction
from balcao.functions.text import words
from balcao.models.assessment import publish_predictions
from balcao.operators.joins import lookup
from balcao.operators.ranking import row_number_over
from balcao.plans.tables import Source, open_job
from balcao.scratch import with_known_size
from balcao.sources.warehouse import Warehouse

# A word's vote is its smoothed purity raised to this power, so discriminative words dominate.
_VOTE_EXPONENT = 4
_SMOOTHING = 2
# Votes are scaled to integers so their sums do not depend on row order.
_VOTE_SCALE = 10**9
# Added to the confidence denominator so a single weak vote yields low confidence.
_UNCERTAINTY_WEIGHT = _VOTE_SCALE // 20


def _get_top_categories(product_words: DataFrame) -> DataFrame:
    """Return each word's `uses` in categorised products and top categories, `first` and `second`."""
    counts = (
        product_words.filter(isnotnull("categoria"))
        .groupBy("word", "categoria")
        .count()
    )
    ranked = counts.withColumn(
        "place", row_number_over([desc("count"), "categoria"], within=["word"])
    )
    category_count = struct("categoria", "count")
    return ranked.groupBy("word").agg(
        F.sum("count").alias("uses"),
        F.max(when(col("place") == 1, category_count)).alias("first"),
        F.max(when(col("place") == 2, category_count)).alias("second"),
    )


def _leave_one_out(top_category_col: str) -> Column:
    """Build a sort key for a top category, excluding the current product from its count.

    The highest support sorts first. The key is null if no support remains.
    """
    category = col(f"{top_category_col}.categoria")
    support = col(f"{top_category_col}.count") - category.eqNullSafe(
        col("categoria")
    ).cast("int")
    return when(
        support > 0, struct((-support).alias("deficit"), category.alias("categoria"))
    )


def suggest_categories(catalogue: DataFrame) -> DataFrame:
    """Suggest categories by having each word of a product's name vote for its top category.

    The product is first excluded from the counts (leave-one-out), which is exactly equivalent to
    training on all other products. This can only swap a word's top two categories. Every product
    also gets an empty-string token, so products without a name fall back to the largest category.
    """
    name_words = array_union(words(coalesce("nome_produto", lit(""))), lit([""]))
    product_words = catalogue.select(
        "id_produto", "categoria", explode(name_words).alias("word")
    )
    top_categories = with_known_size(_get_top_categories(product_words))

    best_category = least(_leave_one_out("first"), _leave_one_out("second"))
    other_product_count = col("uses") - isnotnull("categoria").cast("int")
    purity = -best_category["deficit"] / (other_product_count + _SMOOTHING)
    votes = (
        lookup(product_words, top_categories, "word", spread_by=["id_produto"])
        .groupBy(
            "id_produto", "categoria", best_category["categoria"].alias("candidate")
        )
        .agg(F.sum(ceil(_VOTE_SCALE * purity**_VOTE_EXPONENT)).alias("score"))
    )
    sort_key = when(isnotnull("candidate"), struct(-col("score"), "candidate"))
    return votes.groupBy("id_produto", "categoria").agg(
        F.min(sort_key)["candidate"].alias("categoria_sugerida"),
        fraction(F.max("score"), F.sum("score") + _UNCERTAINTY_WEIGHT).alias(
            "confianca"
        ),
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute the leave-one-out accuracy over products with a known category."""
    correct_count = count_if(col("categoria_sugerida") == col("categoria"))
    labelled_count = count("categoria")
    return suggestions.agg(
        labelled_count.alias("categorizados"),
        fraction(correct_count, labelled_count).alias("acuracia"),
    )


def category_suggestion(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest a category for every product. The accuracy goes to `metrics.categorias`."""
    tables, warehouse = open_job(spark, source, warehouse)
    suggestions = suggest_categories(tables.catalogue)
    return publish_predictions(
        warehouse, "categorias", suggestions, suggestion_accuracy
    )
