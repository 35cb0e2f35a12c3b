"""Reference SQL (DuckDB dialect) stating what queries return.

Each statement lives in a ``.sql`` file in ``sql/`` beside the query modules
and reads the raw tables as views named after them.  Intermediate results
that several statements share (staged listings, the dimensions, the fact, the
wide table) are their own files and are prepended as common table
expressions wherever a statement names them.  Tests run the assembled
statement in DuckDB and compare its rows with the Spark query's.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared intermediate results, in dependency order.
FRAGMENTS = [
    "gazetteer_best",
    "listings_staging",
    "locations_staging",
    "location_first_seen",
    "date_dim",
    "car_dim",
    "location_dim",
    "listing_fact",
    "listings_obt",
    "listing_days_on_market",
    "state_count_pivot",
]

# Query name -> SQL file stating its result.
ORACLE_FILES = {
    "stage_listings": "listings_staging",
    "stage_locations": "locations_staging",
    "build_date_dim": "date_dim",
    "build_car_dim": "car_dim",
    "build_location_dim": "location_dim",
    "build_listing_fact": "listing_fact",
    "build_listings_obt": "listings_obt",
    "apply_daily_snapshot": "apply_daily_snapshot",
    "ingest_snapshots_stream": "ingest_snapshots_stream",
    "lost_location_listings": "lost_location_listings",
    "warehouse_quality_report": "warehouse_quality_report",
    "stream_daily_state_counts": "stream_daily_state_counts",
    "publish_daily_snapshots": "raw_listing_cards",
    "load_landing_files": "load_landing_files",
    "stream_landing_files": "load_landing_files",
    "latest_file_delivery": "latest_file_delivery",
    "read_matching_files": "read_matching_files",
    "blank_strings_to_null": "blank_strings_to_null",
    "late_file_report": "late_file_report",
    "page_url_parts": "page_url_parts",
    "page_fetch_times": "page_fetch_times",
    "price_distribution_by_model": "price_distribution_by_model",
    "top_models": "top_models",
    "price_odometer_by_year": "price_odometer_by_year",
    "listing_share_by_state": "listing_share_by_state",
    "models_listed": "models_listed",
    "state_vs_national": "state_vs_national",
    "suburb_price_map": "suburb_price_map",
    "odometer_by_model": "odometer_by_model",
    "national_average": "national_average",
    "listing_value_table": "listing_value_table",
    "price_odometer_by_type": "price_odometer_by_type",
    "price_trend": "price_trend",
    "price_quantiles_by_model": "price_quantiles_by_model",
    "state_count_pivot": "state_count_pivot",
    "column_value_frequencies": "column_value_frequencies",
    "unpivot_listing_numbers": "unpivot_listing_numbers",
    "select_columns_renamed": "select_columns_renamed",
    "car_hash_keys": "car_hash_keys",
    "location_distances": "location_distances",
    "listing_numeric_features": "listing_numeric_features",
    "scrape_date_fields": "scrape_date_fields",
    "scrape_date_age": "scrape_date_age",
    "odometer_band_series": "odometer_band_series",
    "weekly_listing_summary": "weekly_listing_summary",
    "listing_days_on_market": "listing_days_on_market",
    "listing_price_changes": "listing_price_changes",
    "model_days_on_market": "model_days_on_market",
    "gazetteer_coverage": "gazetteer_coverage",
    "days_to_sell_by_model": "days_to_sell_by_model",
    "daily_market_stock": "daily_market_stock",
    "model_value_retention": "model_value_retention",
    "price_per_distance_by_model": "price_per_distance_by_model",
    "weekly_listing_variety": "weekly_listing_variety",
    "check_odometer_ceiling": "check_odometer_ceiling",
    "check_state_mean_between": "check_state_mean_between",
    "check_price_range": "check_price_range",
    "check_missing_prices": "check_missing_prices",
    "check_state_codes": "check_state_codes",
    "check_forbidden_prices": "check_forbidden_prices",
    "check_blank_text": "check_blank_text",
    "check_text_lengths": "check_text_lengths",
    "check_text_patterns": "check_text_patterns",
    "check_column_pairs": "check_column_pairs",
    "check_distinct_within_record": "check_distinct_within_record",
    "check_price_stats_by_model": "check_price_stats_by_model",
    "check_distinct_counts": "check_distinct_counts",
    "check_state_value_set": "check_state_value_set",
    "check_most_common_model": "check_most_common_model",
    "check_gazetteer_uniqueness": "check_gazetteer_uniqueness",
    "check_suburb_casing": "check_suburb_casing",
    "check_price_presence": "check_price_presence",
    "check_pivot_total": "check_pivot_total",
    "check_daily_row_counts": "check_daily_row_counts",
    "reconcile_window_counts": "reconcile_window_counts",
    "reconcile_daily_row_counts": "reconcile_daily_row_counts",
    "reconcile_distinct_models": "reconcile_distinct_models",
    "reconcile_location_sets": "reconcile_location_sets",
    "reconcile_car_cardinality": "reconcile_car_cardinality",
    "check_fact_relationships": "check_fact_relationships",
    "check_key_sequences": "check_key_sequences",
    "check_listing_date_ranges": "check_listing_date_ranges",
    "check_state_recency": "check_state_recency",
    "check_daily_coverage": "check_daily_coverage",
    "check_suburb_outliers": "check_suburb_outliers",
    "check_daily_count_anomalies": "check_daily_count_anomalies",
}


def _body(name: str) -> str:
    lines = [ln for ln in (SQL_DIR / f"{name}.sql").read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(sql: str, fragment: str) -> bool:
    return re.search(rf"\b{fragment}\b", sql) is not None


def assemble(name: str) -> str:
    """The statement of one SQL file with every fragment it needs as a leading CTE."""
    body = _body(name)
    needed: set[str] = set()
    pending = [f for f in FRAGMENTS if f != name and _uses(body, f)]
    while pending:
        fragment = pending.pop()
        if fragment in needed:
            continue
        needed.add(fragment)
        inner = _body(fragment)
        pending.extend(f for f in FRAGMENTS if f != fragment and f not in needed and _uses(inner, f))
    ctes = [f"{f} AS (\n{_body(f)}\n)" for f in FRAGMENTS if f in needed]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    return {name: assemble(file) for name, file in ORACLE_FILES.items()}
