"""Approximate distinct buyer counts for any period, from hourly sketches without rescanning sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from balcao.functions.dates import weekday_name
from balcao.plans.gold import TIME_CHANNEL_KEY
from balcao.plans.tables import Source, open_job
from balcao.sources.warehouse import Warehouse
from balcao.vocabulary import TOTAL, WEEKDAYS

BUYER_SKETCHES_TABLE = "models.compradores_por_hora"

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog buyer sketch and an exact sales count per date, hour and channel."""
    # Hash the id first, because the sketch ignores empty ids.
    buyer_sketch = hll_sketch_agg(xxhash64("id_cliente"), _REGISTER_BITS)
    return sales.groupBy(*TIME_CHANNEL_KEY).agg(
        count("*").alias("total_vendas"), buyer_sketch.alias("compradores")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers by day, weekday, channel and overall."""
    levels = {
        "dia": col("data").cast("string"),
        "dia_semana": weekday_name("data", WEEKDAYS),
        "canal": col("canal_venda"),
        "total": lit(TOTAL),
    }
    return (
        sketches.withColumns(levels)
        .unpivot(["total_vendas", "compradores"], list(levels), "nivel", "valor")
        .groupBy("nivel", "valor")
        .agg(
            F.sum("total_vendas").alias("total_vendas"),
            hll_sketch_estimate(hll_union_agg("compradores")).alias(
                "clientes_estimados"
            ),
        )
    )


def distinct_customers_estimate(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the hourly sketches and use them to estimate distinct buyers at every rollup level."""
    tables, warehouse = open_job(spark, source, warehouse)
    sketch_table = warehouse[BUYER_SKETCHES_TABLE].replace(
        build_buyer_sketches(tables.sale_lines),
        comment="Combinable sketches of the buyers of each date, hour and channel.",
    )
    return estimate_buyers(sketch_table.read())
