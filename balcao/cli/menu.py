"""Registry of the reports, jobs and streams available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from balcao.incremental import products, repair, sales, time_channel
from balcao.jobs import masking, screening, single_tables
from balcao.models import (
    categories,
    competitor_index,
    distinct_buyers,
    duplicates,
    forecast,
    prices,
    repurchase,
    segment_limits,
)
from balcao.quality import audits, freshness, monitoring, reconciliation, restatements
from balcao.reports import (
    commercial,
    crossings,
    customers,
    filters,
    measures,
    price_history,
    pricing,
)
from balcao.streaming import (
    customer_segments,
    gate,
    hourly_revenue,
    merges,
    price_position,
)

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


# Reports take (spark, source) and are read-only. Dashboard reports also accept a filter.
SALES_REPORTS = _index_by_name(
    commercial.commercial_dataset,
    commercial.commercial_kpis,
    commercial.revenue_by_day_channel,
    commercial.revenue_by_channel,
    commercial.revenue_by_weekday,
    commercial.revenue_by_hour,
    commercial.revenue_by_category,
    commercial.top_products_filtered,
)
CUSTOMER_REPORTS = _index_by_name(
    customers.customer_kpis,
    customers.segment_summary,
    customers.revenue_by_region,
    customers.state_summary,
    customers.region_segment_summary,
    customers.customer_ranking,
)
PRICE_REPORTS = _index_by_name(
    pricing.pricing_dataset,
    pricing.pricing_kpis,
    pricing.price_class_by_situation,
    pricing.category_price_gap,
    pricing.price_action_list,
)
UNFILTERED_REPORTS = _index_by_name(
    commercial.top_products_per_category,
    commercial.sales_period,
    customers.customers_to_activate,
    customers.segment_channel_preference,
    customers.segment_limit_comparison,
    customers.revenue_concentration,
    pricing.above_market_summary,
    pricing.suspect_price_review,
    pricing.top_sellers_above_market,
    pricing.price_class_without_suspects,
    price_history.market_price_at_sale_time,
    price_history.suspect_price_episodes,
    crossings.region_category_revenue,
    crossings.best_sellers_by_dimension,
    crossings.sales_subtotals,
    crossings.segment_price_exposure,
    filters.dashboard_filter_values,
    measures.shared_measures_across_grains,
    audits.raw_column_profile,
    audits.duplicate_key_audit,
    audits.orphan_references,
    audits.sales_before_creation,
    audits.brand_mismatch_pairs,
    audits.homonym_products,
    audits.thin_competitor_coverage,
    reconciliation.row_accounting,
    reconciliation.revenue_reconciliation,
    reconciliation.quality_revenue_impact,
    reconciliation.extended_quality_scoreboard,
    restatements.revenue_restatement_bridge,
    segment_limits.customer_revenue_quantiles,
    segment_limits.segment_limits_refit,
    prices.competitor_ratio_quantiles,
    prices.price_elasticity,
    competitor_index.competitor_price_index,
    duplicates.duplicate_product_groups,
)
REPORTS = SALES_REPORTS | CUSTOMER_REPORTS | PRICE_REPORTS | UNFILTERED_REPORTS

# Jobs take (spark, source, warehouse) and write tables.
JOBS = _index_by_name(
    single_tables.silver_products,
    single_tables.silver_customers,
    single_tables.silver_competitor_prices,
    single_tables.silver_sales,
    single_tables.gold_time_channel,
    single_tables.gold_product_sales,
    single_tables.gold_customer_segments,
    single_tables.gold_sales_wide,
    single_tables.gold_price_position,
    single_tables.gold_quality_scoreboard,
    masking.masked_customer_export,
    screening.expectation_metrics,
    screening.rejected_rows,
    monitoring.quality_alerts,
    freshness.delivery_freshness,
    sales.merge_sale_deliveries,
    products.merge_product_deliveries,
    products.product_version_history,
    repair.late_registration_repair,
    time_channel.incremental_time_channel_refresh,
    distinct_buyers.distinct_customers_estimate,
    prices.price_anomaly_scores,
    forecast.hourly_sales_forecast,
    repurchase.repurchase_propensity,
    categories.category_suggestion,
)

# Streams take (warehouse, landing, tables).
STREAMS = _index_by_name(
    gate.gate_deliveries,
    merges.follow_time_channel,
    merges.follow_catalogue,
    hourly_revenue.follow_hourly_revenue,
    customer_segments.follow_customer_segments,
    price_position.follow_price_position,
)


def format_overview() -> str:
    """List the registered names by command, each with the first line of its docstring."""
    lines = []
    for command, queries in (("report", REPORTS), ("job", JOBS), ("stream", STREAMS)):
        lines.append(f"balcao {command}")
        lines += [
            f"  {name:34}{query.__doc__.splitlines()[0]}"
            for name, query in queries.items()
        ]
    return "\n".join(lines)
