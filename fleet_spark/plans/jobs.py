"""Whole jobs of the fleet analyses, each reading its inputs and writing its outputs.

* ``load_store``: raw inputs -> the seven store tables and the lineage table.
* ``run_profitability``: store -> vehicle-month profit table and segment, city and cost CSVs.
* ``run_pricing_factors``: listings -> correlation and factor CSVs.
* ``run_rent_model``: listings -> metrics table and JSON, importance and test predictions.
* ``run_churn_features``: store -> per-vehicle churn feature table.
* ``run_segmentation``: features -> per-vehicle segments, tier and cluster profiles.
* ``run_churn_models``: features -> leaderboard, lift, coefficients, importance and risk list.

Each ``*_job(spark, data_dir)`` query runs the job into a fresh folder under the
session's shared checkpoint folder and returns its headline table.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.operators import assets, profitability as prof, quality
from fleet_spark.operators.ranking import materialize
from fleet_spark.plans import churn as churn_plans
from fleet_spark.plans import pricing as pricing_plans
from fleet_spark.plans.sqltext import STORE_CTES, with_ctes
from fleet_spark.plans.store import (
    CITY_FACTOR_CTES,
    DISPOSAL_CTES,
    FleetInputs,
    LISTING_TABLE_SQL,
    RENTAL_ACTIVITY_TABLE_SQL,
)
from fleet_spark.session import scratch_path
from fleet_spark.sources import export
from fleet_spark.sources.store import STORE_TABLES, read_table, register_views, write_table
from fleet_spark.sources.tables import INVOICES, LISTINGS, RENTALS, read_invoices, read_listings, read_rentals, table_path

DEFAULT_LOAD_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


def load_store(
    spark: SparkSession, data_dir: str, store_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME, cfg: Scenario = DEFAULT
) -> DataFrame:
    """Builds and replaces the store from the raw inputs; returns the row count of each stored table.

    The invoice lines are read three times: for the vehicle master (which also yields parking tiers and
    disposals), for the monthly costs and for the city factors.
    """
    inputs = FleetInputs(spark, data_dir, cfg)
    tables = {
        "vehicle_asset": inputs.vehicles,
        "cost_monthly": inputs.costs,
        "city_factor": assets.city_factor(inputs.invoices, inputs.monthly_rent),
        "disposal": inputs.disposals,
        "getaround_pricing": assets.listing_table(inputs.listings),
        "getaround_rental_activity": assets.rental_activity_table(inputs.rentals),
        "segment_rent_benchmark": inputs.benchmark,
    }
    for name, table in tables.items():
        write_table(table, store_dir, name)
    paths = {n: table_path(data_dir, n) for n in (INVOICES, LISTINGS, RENTALS)}
    write_table(quality.provenance(spark, loaded_at, paths), store_dir, "data_source")
    return quality.table_counts(stored_tables(spark, store_dir))


def stored_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, store_dir, n) for n in STORE_TABLES}


def run_profitability(spark: SparkSession, store_dir: str, out_dir: str, cfg: Scenario = DEFAULT) -> DataFrame:
    """Capped TCO, profit and the three summaries from the store; returns the segment table."""
    register_views(spark, store_dir)
    costs = prof.monthly_tco(spark.table("cost_monthly"), spark.table("vehicle_asset"))
    costs.createOrReplaceTempView("fleet_month_cost")
    tco = materialize(costs)
    cap = prof.maintenance_cap_value(tco, cfg.maintenance_cap_quantile)
    capped = prof.apply_maintenance_cap(tco, cap)
    profit = prof.add_profit_estimate(capped, spark.table("segment_rent_benchmark"), cfg)
    profit.write.parquet(f"{out_dir}/vehicle_month_profit")
    profit = spark.read.parquet(f"{out_dir}/vehicle_month_profit")
    segments = prof.summarize_by_segment(profit)
    export.write_csv(segments, f"{out_dir}/segment_profitability")
    export.write_csv(prof.summarize_by_city(profit), f"{out_dir}/city_profitability")
    export.write_csv(prof.cost_breakdown_by_segment(profit), f"{out_dir}/segment_cost_breakdown")
    spark.createDataFrame([(float(cap) if cap is not None else None, cfg.utilization)], "maintenance_cap double, utilization double").coalesce(
        1
    ).write.json(f"{out_dir}/profitability_parameters")
    return segments


def run_pricing_factors(spark: SparkSession, data_dir: str, out_dir: str, store_dir: str | None = None, cfg: Scenario = DEFAULT) -> DataFrame:
    """Factor tables of the cleaned listings; returns the price driver summary."""
    p = pricing_plans.Pricing(spark, data_dir, cfg, store_dir)
    corr = p.correlation()
    export.write_csv(corr, f"{out_dir}/correlation_matrix")
    for col in ("car_type", "fuel", "mileage_bin"):
        export.write_csv(p.by(col), f"{out_dir}/factor_{col}")
    lift = p.lift()
    if lift.limit(1).count() > 0:
        export.write_csv(lift, f"{out_dir}/factor_config_lift")
    return p.drivers()


def run_rent_model(spark: SparkSession, data_dir: str, out_dir: str, store_dir: str | None = None, cfg: Scenario = DEFAULT) -> DataFrame:
    """Splits, fits baseline and ridge on training rows, writes metrics, importance and predictions."""
    p = pricing_plans.Pricing(spark, data_dir, cfg, store_dir)
    metrics = materialize(p.metrics())
    export.write_csv(metrics, f"{out_dir}/model_metrics")
    export.write_metrics_json(metrics, f"{out_dir}/model_metrics_json")
    export.write_csv(p.importance(), f"{out_dir}/feature_importance")
    p.predictions().write.parquet(f"{out_dir}/test_predictions")
    return metrics


def run_churn_features(spark: SparkSession, store_dir: str, out_dir: str, cfg: Scenario = DEFAULT) -> churn_plans.ChurnData:
    """Per-vehicle churn features from the stored cost and vehicle tables, written as Parquet."""
    costs = read_table(spark, store_dir, "cost_monthly")
    vehicles = read_table(spark, store_dir, "vehicle_asset")
    data = churn_plans.ChurnData(spark, None, cfg, vehicle_month=costs, vehicles=vehicles)
    data.features.write.parquet(f"{out_dir}/churn_features")
    export.write_csv(churn_plans.features.describe_rfm(data.features), f"{out_dir}/rfm_describe")
    export.write_csv(churn_plans.features.churn_overview(data.features), f"{out_dir}/churn_overview")
    return data


def run_segmentation(spark: SparkSession, data: churn_plans.ChurnData, out_dir: str) -> DataFrame:
    """Scores, tiers and clusters per vehicle, tier and cluster profiles, silhouette report."""
    from fleet_spark.operators import segmentation

    segments = data.segments()
    segments.write.parquet(f"{out_dir}/vehicle_segments")
    export.write_csv(segmentation.group_profile(data.scores, "asset_tier"), f"{out_dir}/tier_profile")
    assigned, inertia = data.kmeans
    export.write_csv(
        segmentation.group_profile(assigned.select("vehicle_id", "cluster").join(data.features, "vehicle_id"), "cluster"),
        f"{out_dir}/cluster_profile",
    )
    sil, size = segmentation.silhouette(assigned, data.cfg.silhouette_sample, data.cfg.seed)
    report = {"silhouette": None if sil is None else round(sil, 3), "sample_size": size, "inertia": round(inertia, 1)}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(
        f"{out_dir}/cluster_quality"
    )
    return segments


def run_churn_models(spark: SparkSession, cm: churn_plans.ChurnModels, out_dir: str) -> DataFrame:
    """Writes lift, coefficients, importance and the risk list of six fitted churn models; returns their leaderboard."""
    board = cm.leaderboard.drop("_auc")
    export.write_csv(board, f"{out_dir}/model_metrics")
    from fleet_spark.operators import evaluation

    export.write_csv(evaluation.decile_lift(cm.best_scores(), "churned", "churn_probability", "vehicle_id"), f"{out_dir}/decile_lift")
    export.write_csv(churn_plans.logistic_coefficients_of(cm, spark), f"{out_dir}/logistic_coefficients")
    export.write_csv(churn_plans.permutation_importance(cm, cm.data.cfg.permutation_repeats, cm.data.cfg.seed), f"{out_dir}/permutation_importance")
    churn_plans.risk_list_of(cm).write.parquet(f"{out_dir}/churn_risk_list")
    return board


# Queries that run a whole job into a fresh folder and return its headline table.


def fleet_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load job: raw inputs to the seven store tables and lineage; returns row counts."""
    return load_store(spark, data_dir, scratch_path(spark, "fleet-store"))


def store_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each table of a freshly loaded store."""
    return fleet_store_load(spark, data_dir)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared key, uniqueness, reference and not-null rules in a freshly loaded store."""
    store = scratch_path(spark, "fleet-store")
    load_store(spark, data_dir, store)
    return quality.audit_constraints(stored_tables(spark, store))


def provenance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage rows written by a load: table, source, load time and rule."""
    store = scratch_path(spark, "fleet-store")
    load_store(spark, data_dir, store)
    return read_table(spark, store, "data_source")


def profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profitability job on a freshly loaded store; returns segment profitability."""
    store = scratch_path(spark, "fleet-store")
    load_store(spark, data_dir, store)
    return run_profitability(spark, store, scratch_path(spark, "profitability"))


def pricing_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole price-factor job; returns the price driver summary."""
    return run_pricing_factors(spark, data_dir, scratch_path(spark, "pricing-factors"))


def rent_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rent-model job; returns the baseline and ridge metrics."""
    return run_rent_model(spark, data_dir, scratch_path(spark, "rent-model"))


CHURN_JOB_COLUMNS = (
    "vehicle_id", "frequency", "monetary", "recency_months", "tenure_months", "active_density",
    "maint_trend_ratio", "active_trend_ratio", "segment", "city_id", "churned",
)


def churn_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole churn feature job from a freshly loaded store; returns the written feature rows."""
    store = scratch_path(spark, "fleet-store")
    load_store(spark, data_dir, store)
    out = scratch_path(spark, "churn-features")
    run_churn_features(spark, store, out)
    return spark.read.parquet(f"{out}/churn_features").select(*CHURN_JOB_COLUMNS)


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job; returns scores, tier and cluster per observed vehicle."""
    data = churn_plans.churn_data(spark, data_dir)
    out = scratch_path(spark, "segmentation")
    run_segmentation(spark, data, out)
    return spark.read.parquet(f"{out}/vehicle_segments")


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole churn model job; returns the six-model leaderboard, best first."""
    return run_churn_models(spark, churn_plans.churn_models(spark, data_dir), scratch_path(spark, "churn-models"))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job in order, raw inputs to the risk list; returns one row per step with its output."""
    root = scratch_path(spark, "refresh")
    store = f"{root}/store"
    steps = []
    counts = load_store(spark, data_dir, store)
    steps.append(("fleet_store_load", store, counts.agg(F.sum("row_count")).first()[0]))
    seg = run_profitability(spark, store, f"{root}/profitability")
    steps.append(("profitability", f"{root}/profitability", seg.count()))
    drivers = run_pricing_factors(spark, data_dir, f"{root}/pricing", store)
    steps.append(("pricing_factors", f"{root}/pricing", drivers.count()))
    metrics = run_rent_model(spark, data_dir, f"{root}/rent_model", store)
    steps.append(("rent_model", f"{root}/rent_model", metrics.count()))
    data = run_churn_features(spark, store, f"{root}/churn_features")
    steps.append(("churn_features", f"{root}/churn_features", data.features.count()))
    segs = run_segmentation(spark, data, f"{root}/segmentation")
    steps.append(("segmentation", f"{root}/segmentation", segs.count()))
    models = churn_plans.ChurnModels(data)
    board = run_churn_models(spark, models, f"{root}/churn_models")
    steps.append(("churn_models", f"{root}/churn_models", board.count()))
    profit = spark.read.parquet(f"{root}/profitability/vehicle_month_profit")
    briefs = {
        "profitability_brief": profit_brief_of(profit, metrics, data.cfg.utilization),
        "churn_risk_brief": churn_plans.risk_brief_of(models),
    }
    for name, brief in briefs.items():
        brief.write.parquet(f"{root}/{name}")
        steps.append((name, f"{root}/{name}", spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(
        [(i + 1, n, p, int(r)) for i, (n, p, r) in enumerate(steps)], "step int, job string, output string, rows bigint"
    )


def result_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profitability written as CSV with a header and read back with its schema."""
    from fleet_spark.plans.profitability import segment_profitability

    seg = segment_profitability(spark, data_dir)
    path = export.write_csv(seg, scratch_path(spark, "segment-profitability-csv"))
    return export.read_csv(spark, path, seg.schema)


def metrics_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent model metrics written as one JSON document and read back as (metric, model, value)."""
    metrics = materialize(pricing_plans.Pricing(spark, data_dir).metrics())
    path = export.write_metrics_json(metrics, scratch_path(spark, "rent-metrics-json"))
    return export.read_metrics_json(spark, path)


def profitability_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: profit extremes, best margin, cap, utilisation and the rent model's MAPE gain."""
    from fleet_spark.plans.profitability import _profitability

    p = _profitability(spark, data_dir)
    return profit_brief_of(p.profit, pricing_plans.Pricing(spark, data_dir).metrics(), p.inputs.cfg.utilization)


def profit_brief_of(profit: DataFrame, metrics: DataFrame, utilization: float) -> DataFrame:
    ext = prof.profit_extremes(prof.summarize_by_segment(profit), prof.summarize_by_city(profit))
    gain = pricing_plans.pricing_gain(metrics)

    def pick(scope, extreme, col):
        return F.max(F.when((F.col("scope") == scope) & (F.col("extreme") == extreme), F.col(col)))

    one = ext.agg(
        pick("segment", "best", "name").alias("best_segment"),
        pick("segment", "best", "avg_est_profit").alias("best_segment_profit"),
        pick("segment", "best", "profit_margin").alias("best_segment_margin"),
        pick("segment", "worst", "name").alias("worst_segment"),
        pick("segment", "worst", "avg_est_profit").alias("worst_segment_profit"),
        pick("city", "best", "name").cast("long").alias("best_city"),
        pick("city", "best", "avg_est_profit").alias("best_city_profit"),
        pick("city", "worst", "name").cast("long").alias("worst_city"),
        pick("city", "worst", "avg_est_profit").alias("worst_city_profit"),
    )
    cap = profit.select("maintenance_cap").limit(1)
    out = one.crossJoin(cap).crossJoin(gain.select("mape_gain_points", "mape_gain_relative"))
    return out.select(
        "best_segment", "best_segment_profit", "best_segment_margin", "worst_segment", "worst_segment_profit",
        "best_city", "best_city_profit", "worst_city", "worst_city_profit", "maintenance_cap",
        F.lit(utilization).alias("utilization"), "mape_gain_points", "mape_gain_relative",
    )


STORE_CTES_ALL = with_ctes(
    STORE_CTES,
    CITY_FACTOR_CTES,
    DISPOSAL_CTES,
    f"getaround_pricing AS ({LISTING_TABLE_SQL.strip()}),\n"
    f"getaround_rental_activity AS ({RENTAL_ACTIVITY_TABLE_SQL.strip()})",
)

STORE_TABLE_COUNTS_SQL = STORE_CTES_ALL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORE_TABLES
)
FLEET_STORE_LOAD_SQL = STORE_TABLE_COUNTS_SQL

_STORE_COLUMNS = {
    "vehicle_asset": ("vehicle_id", "brand", "model", "segment", "fuel_type", "model_year", "city_id", "purchase_price", "purchase_date"),
    "cost_monthly": ("vehicle_id", "month", "depreciation", "insurance", "maintenance", "parking"),
    "city_factor": ("city_id", "month", "fleet_size", "avg_maintenance", "competitor_avg_rent", "demand_index"),
    "disposal": ("vehicle_id", "disposal_date", "residual_value"),
    "segment_rent_benchmark": ("segment", "median_daily_rent", "median_monthly_rent", "sample_size"),
}


def _key_sql(table: str, rule: str, keys) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    distinct = f"count(DISTINCT ({', '.join(keys)}))" if len(keys) > 1 else f"count(DISTINCT {keys[0]})"
    non_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{','.join(keys)}' AS columns, count(*) AS rows, "
        f"count(*) FILTER (WHERE {any_null}) + (count(*) FILTER (WHERE {non_null}) - "
        f"(SELECT {distinct} FROM {table} WHERE {non_null})) AS violations FROM {table}"
    )


_AUDIT_PARTS = [_key_sql(t, "primary key", k) for t, k in quality.PRIMARY_KEYS.items()]
_AUDIT_PARTS += [_key_sql(t, "unique", k) for t, k in quality.UNIQUE_KEYS.items()]
_AUDIT_PARTS += [
    f"SELECT '{c}' AS table_name, 'foreign key' AS rule, '{k}' AS columns, (SELECT count(*) FROM {c}) AS rows, "
    f"count(*) AS violations FROM {c} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"
    for c, k, p in quality.FOREIGN_KEYS
]
_AUDIT_PARTS += [
    f"SELECT '{t}' AS table_name, 'not null' AS rule, '{col}' AS columns, count(*) AS rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {t}"
    for t in quality.NOT_NULL_ALL
    for col in _STORE_COLUMNS[t]
]
_AUDIT_PARTS += [
    f"SELECT '{t}' AS table_name, 'not null' AS rule, '{col}' AS columns, count(*) AS rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {t}"
    for t, cols in quality.NOT_NULL_SOME.items()
    for col in cols
]
CONSTRAINT_AUDIT_SQL = STORE_CTES_ALL + "\nUNION ALL\n".join(_AUDIT_PARTS)

PROFITABILITY_JOB_SQL = None  # set below from the segment profitability statement


def _bind_statements():
    from fleet_spark.plans import churn as c
    from fleet_spark.plans import pricing as pr
    from fleet_spark.plans import profitability as pf

    cols = ", ".join(CHURN_JOB_COLUMNS)
    return (
        pf.SEGMENT_PROFITABILITY_SQL,
        pf.SEGMENT_PROFITABILITY_SQL,
        pr.PRICE_DRIVER_SUMMARY_SQL,
        with_ctes(STORE_CTES, c.FEATURE_CTES) + f"SELECT {cols} FROM churn_features",
    )


PROFITABILITY_JOB_SQL, RESULT_CSV_ROUNDTRIP_SQL, PRICING_FACTOR_JOB_SQL, CHURN_FEATURE_JOB_SQL = _bind_statements()


def land_invoices(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Lands the raw invoice lines as the typed invoice table (each invoice once).

    The table is versioned: the new version replaces any previous one for readers, and the
    previous files are kept.
    """
    from fleet_spark.sources.versions import read_version, write_version

    write_version(assets.normalize_invoices(read_invoices(spark, data_dir)), table_root)
    return read_version(spark, table_root)


def invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice table with a month key, each invoice once, landed in a fresh folder."""
    return land_invoices(spark, data_dir, scratch_path(spark, "invoices"))


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listing table (eight core columns) landed from the raw export."""
    store = scratch_path(spark, "fleet-store")
    write_table(assets.listing_table(read_listings(spark, data_dir)), store, "getaround_pricing")
    return read_table(spark, store, "getaround_pricing")


def rental_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rental activity table landed from the raw export."""
    store = scratch_path(spark, "fleet-store")
    write_table(assets.rental_activity_table(read_rentals(spark, data_dir)), store, "getaround_rental_activity")
    return read_table(spark, store, "getaround_rental_activity")


def _bind_ingest_statements():
    from fleet_spark.plans import store as st

    return st.INVOICE_TABLE_SQL, st.LISTING_TABLE_SQL, st.RENTAL_ACTIVITY_TABLE_SQL


INVOICE_INGEST_SQL, LISTING_INGEST_SQL, RENTAL_ACTIVITY_INGEST_SQL = _bind_ingest_statements()
