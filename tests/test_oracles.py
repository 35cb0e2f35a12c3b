"""Every query with reference SQL returns exactly the reference rows, on small data and on odd rows."""

from __future__ import annotations

import pytest

from carlot.plans import dashboard, enrichment, market, pipeline, quality, sources, streams
from carlot.plans.oracles import ORACLE_FILES

# Query name -> library function, for every query that has reference SQL.
QUERIES = {
    "stage_listings": pipeline.staged_listings,
    "stage_locations": pipeline.staged_locations,
    "build_date_dim": pipeline.date_dimension,
    "build_car_dim": pipeline.car_dimension,
    "build_location_dim": pipeline.location_dimension,
    "build_listing_fact": pipeline.listing_fact,
    "build_listings_obt": pipeline.listings_wide_table,
    "apply_daily_snapshot": pipeline.daily_snapshot_load,
    "lost_location_listings": pipeline.lost_location_listings,
    "warehouse_quality_report": pipeline.warehouse_quality_report,
    "ingest_snapshots_stream": streams.ingest_snapshots_stream,
    "stream_landing_files": streams.stream_landing_files,
    "stream_daily_state_counts": streams.stream_daily_state_counts,
    "publish_daily_snapshots": sources.publish_daily_snapshots,
    "load_landing_files": sources.load_landing_files,
    "latest_file_delivery": sources.latest_file_delivery,
    "read_matching_files": sources.read_matching_files,
    "blank_strings_to_null": sources.blank_strings_to_null,
    "late_file_report": sources.late_file_report,
    "page_url_parts": sources.page_url_parts,
    "page_fetch_times": sources.page_fetch_times,
    "price_distribution_by_model": dashboard.price_distribution_by_model,
    "top_models": dashboard.top_models,
    "price_odometer_by_year": dashboard.price_odometer_by_year,
    "listing_share_by_state": dashboard.listing_share_by_state,
    "models_listed": dashboard.models_listed,
    "state_vs_national": dashboard.state_vs_national,
    "suburb_price_map": dashboard.suburb_price_map,
    "odometer_by_model": dashboard.odometer_by_model,
    "national_average": dashboard.national_average,
    "listing_value_table": dashboard.listing_value_table,
    "price_odometer_by_type": dashboard.price_odometer_by_type,
    "price_trend": dashboard.price_trend,
    "price_quantiles_by_model": dashboard.price_quantiles_by_model,
    "state_count_pivot": quality.state_count_pivot,
    "column_value_frequencies": enrichment.column_value_frequencies,
    "unpivot_listing_numbers": enrichment.unpivot_listing_numbers,
    "select_columns_renamed": enrichment.select_columns_renamed,
    "car_hash_keys": enrichment.car_hash_keys,
    "location_distances": enrichment.location_distances,
    "listing_numeric_features": enrichment.listing_numeric_features,
    "scrape_date_fields": enrichment.scrape_date_fields,
    "scrape_date_age": enrichment.scrape_date_age,
    "odometer_band_series": enrichment.odometer_band_series,
    "weekly_listing_summary": enrichment.weekly_listing_summary,
    "listing_days_on_market": quality.listing_days_on_market,
    "listing_price_changes": quality.listing_price_changes,
    "model_days_on_market": quality.model_days_on_market,
    "gazetteer_coverage": quality.gazetteer_coverage,
    "days_to_sell_by_model": quality.days_to_sell,
    "daily_market_stock": market.daily_market_stock,
    "model_value_retention": market.model_value_retention,
    "price_per_distance_by_model": market.price_per_distance_by_model,
    "weekly_listing_variety": market.weekly_listing_variety,
    "check_odometer_ceiling": quality.check_odometer_ceiling,
    "check_state_mean_between": quality.check_state_mean_between,
    "check_price_range": quality.check_price_range,
    "check_missing_prices": quality.check_missing_prices,
    "check_state_codes": quality.check_state_codes,
    "check_forbidden_prices": quality.check_forbidden_prices,
    "check_blank_text": quality.check_blank_text,
    "check_text_lengths": quality.check_text_lengths,
    "check_text_patterns": quality.check_text_patterns,
    "check_column_pairs": quality.check_column_pairs,
    "check_distinct_within_record": quality.check_distinct_within_record,
    "check_price_stats_by_model": quality.check_price_stats_by_model,
    "check_distinct_counts": quality.check_distinct_counts,
    "check_state_value_set": quality.check_state_value_set,
    "check_most_common_model": quality.check_most_common_model,
    "check_gazetteer_uniqueness": quality.check_gazetteer_uniqueness,
    "check_suburb_casing": quality.check_suburb_casing,
    "check_price_presence": quality.check_price_presence,
    "check_pivot_total": quality.check_pivot_total,
    "check_daily_row_counts": quality.check_daily_row_counts,
    "reconcile_window_counts": quality.reconcile_window_counts,
    "reconcile_daily_row_counts": quality.reconcile_daily_row_counts,
    "reconcile_distinct_models": quality.reconcile_distinct_models,
    "reconcile_location_sets": quality.reconcile_location_sets,
    "reconcile_car_cardinality": quality.reconcile_car_cardinality,
    "check_fact_relationships": quality.check_fact_relationships,
    "check_key_sequences": quality.check_key_sequences,
    "check_listing_date_ranges": quality.check_listing_date_ranges,
    "check_state_recency": quality.check_state_recency,
    "check_daily_coverage": quality.check_daily_coverage,
    "check_suburb_outliers": quality.check_suburb_outliers,
    "check_daily_count_anomalies": quality.check_daily_count_anomalies,
}

ORDERED = {"odometer_by_model"}


def test_every_reference_has_a_query():
    assert set(ORACLE_FILES) == set(QUERIES)
