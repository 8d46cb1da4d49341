"""Pairs of (query, DuckDB statement) from the library, and a DuckDB connection over a data folder."""

from __future__ import annotations

import duckdb

from fleet_spark.plans import billing, churn, fleet, jobs, market, pricing, store

TABLES = ("maintenance_invoices", "rental_listings", "rental_activity")

PAIRS = {
    "invoice_table": (store.invoice_table, store.INVOICE_TABLE_SQL),
    "vehicle_asset": (store.vehicle_asset, store.VEHICLE_ASSET_SQL),
    "city_parking_tier": (store.city_parking_tier, store.CITY_PARKING_TIER_SQL),
    "cost_monthly": (store.cost_monthly, store.COST_MONTHLY_SQL),
    "city_factor": (store.city_factor, store.CITY_FACTOR_SQL),
    "disposal": (store.disposal, store.DISPOSAL_SQL),
    "city_factor_rollup": (store.city_factor_rollup, store.CITY_FACTOR_ROLLUP_SQL),
    "segment_rent_benchmark": (store.segment_rent_benchmark, store.SEGMENT_RENT_BENCHMARK_SQL),
    "global_monthly_rent": (store.global_monthly_rent, store.GLOBAL_MONTHLY_RENT_SQL),
    "listing_table": (store.listing_table, store.LISTING_TABLE_SQL),
    "rental_activity_table": (store.rental_activity_table, store.RENTAL_ACTIVITY_TABLE_SQL),
    "pricing_source_fallback": (pricing.pricing_source_fallback, pricing.PRICING_SOURCE_FALLBACK_SQL),
    "clean_listings": (pricing.clean_listings, pricing.CLEAN_LISTINGS_SQL),
    "rent_spearman_matrix": (pricing.rent_spearman_matrix, pricing.RENT_SPEARMAN_MATRIX_SQL),
    "rent_by_car_type": (pricing.rent_by_car_type, pricing.RENT_BY_CAR_TYPE_SQL),
    "rent_by_fuel": (pricing.rent_by_fuel, pricing.RENT_BY_FUEL_SQL),
    "rent_by_mileage_bin": (pricing.rent_by_mileage_bin, pricing.RENT_BY_MILEAGE_BIN_SQL),
    "equipment_rent_lift": (pricing.equipment_rent_lift, pricing.EQUIPMENT_RENT_LIFT_SQL),
    "price_driver_summary": (pricing.price_driver_summary, pricing.PRICE_DRIVER_SUMMARY_SQL),
    "rent_train_test_split": (pricing.rent_train_test_split, pricing.RENT_TRAIN_TEST_SPLIT_SQL),
    "rent_median_baseline": (pricing.rent_median_baseline, pricing.RENT_MEDIAN_BASELINE_SQL),
    "in_sample_median_baseline": (pricing.in_sample_median_baseline, pricing.IN_SAMPLE_MEDIAN_BASELINE_SQL),
    "monthly_activity": (churn.monthly_activity, churn.MONTHLY_ACTIVITY_SQL),
    "rfm_features": (churn.rfm_features, churn.RFM_FEATURES_SQL),
    "trend_features": (churn.trend_features, churn.TREND_FEATURES_SQL),
    "churn_features": (churn.churn_features, churn.CHURN_FEATURES_SQL),
    "rfm_describe": (churn.rfm_describe, churn.RFM_DESCRIBE_SQL),
    "churn_overview": (churn.churn_overview, churn.CHURN_OVERVIEW_SQL),
    "churn_model_features": (churn.churn_model_features, churn.CHURN_MODEL_FEATURES_SQL),
    "churn_classification_metrics": (churn.churn_classification_metrics, churn.CHURN_CLASSIFICATION_METRICS_SQL),
    "rolling_rfm_snapshots": (churn.rolling_rfm_snapshots, churn.ROLLING_RFM_SNAPSHOTS_SQL),
    "rfm_scores": (churn.rfm_scores, churn.RFM_SCORES_SQL),
    "asset_tiers": (churn.asset_tiers, churn.ASSET_TIERS_SQL),
    "tier_profile": (churn.tier_profile, churn.TIER_PROFILE_SQL),
    "store_table_counts": (jobs.store_table_counts, jobs.STORE_TABLE_COUNTS_SQL),
    "constraint_audit": (jobs.constraint_audit, jobs.CONSTRAINT_AUDIT_SQL),
    "fleet_store_load": (jobs.fleet_store_load, jobs.FLEET_STORE_LOAD_SQL),
    "profitability_job": (jobs.profitability_job, jobs.PROFITABILITY_JOB_SQL),
    "pricing_factor_job": (jobs.pricing_factor_job, jobs.PRICING_FACTOR_JOB_SQL),
    "churn_feature_job": (jobs.churn_feature_job, jobs.CHURN_FEATURE_JOB_SQL),
    "invoice_ingest": (jobs.invoice_ingest, jobs.INVOICE_INGEST_SQL),
    "listing_ingest": (jobs.listing_ingest, jobs.LISTING_INGEST_SQL),
    "rental_activity_ingest": (jobs.rental_activity_ingest, jobs.RENTAL_ACTIVITY_INGEST_SQL),
    "result_csv_roundtrip": (jobs.result_csv_roundtrip, jobs.RESULT_CSV_ROUNDTRIP_SQL),
    "rental_delay_profile": (market.rental_delay_profile, market.RENTAL_DELAY_PROFILE_SQL),
    "fleet_balance": (fleet.fleet_balance, fleet.FLEET_BALANCE_SQL),
    "fleet_lifetime_curve": (fleet.fleet_lifetime_curve, fleet.FLEET_LIFETIME_CURVE_SQL),
    "model_repair_index": (fleet.model_repair_index, fleet.MODEL_REPAIR_INDEX_SQL),
    "double_entered_invoices": (billing.double_entered_invoices, billing.DOUBLE_ENTERED_INVOICES_SQL),
    "maintenance_accrual_job": (billing.maintenance_accrual_job, billing.MAINTENANCE_ACCRUAL_SQL),
    "rental_buffer_tradeoff": (market.rental_buffer_tradeoff, market.RENTAL_BUFFER_TRADEOFF_SQL),
}


def connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
