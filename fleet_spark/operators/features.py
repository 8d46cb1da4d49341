"""Vehicle activity features for segmentation and churn.

All per-vehicle features come from one ``groupBy`` over vehicle-month rows with
conditional aggregates on how long before the anchor a month lies: features only read
months up to the anchor and the churn label only those after it, so no outcome month can
leak into a feature and no second pass or self-join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, RFM_PLUS_TREND_FEATURES, Scenario
from fleet_spark.functions.months import index_to_month, month_to_index
from fleet_spark.functions.numerics import money_mean, round_half_even, safe_divide
from fleet_spark.operators.ranking import exact_quantiles


def month_index(month: str) -> int:
    year, mon = month.split("-")
    return int(year) * 12 + int(mon)


def monthly_activity(costs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle-month maintenance (uncapped) with the vehicle's segment, year, city, price, fuel, brand."""
    v = vehicles.select("vehicle_id", "segment", "model_year", "city_id", "purchase_price", "fuel_type", "brand")
    return costs.select("vehicle_id", "month", "maintenance").join(v, "vehicle_id", "inner")


def month_window(activity: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with start <= month <= end ('YYYY-MM' keys compare as text)."""
    return activity.where(F.col("month").between(F.lit(start), F.lit(end)))


def _cents(c: Column) -> Column:
    return F.round(c * F.lit(100.0)).cast("long")


def _money(cents: Column) -> Column:
    return cents.cast("double") / F.lit(100.0)


def _activity_features(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """RFM, trend and label columns per key from vehicle-months with ``_back``: months before the anchor.

    Months after the anchor have a negative ``_back`` and only decide the label. Keys without a month up
    to the anchor get no row.
    """
    b = F.col("_back")
    observed = b >= 0
    cents = _cents(F.col("maintenance"))

    def window_count(cond: Column) -> Column:
        return F.count_if(observed & cond)

    def window_cents(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(observed & cond, cents)), F.lit(0))

    agg = rows.groupBy(*keys).agg(
        F.count_if(observed).alias("frequency"),
        F.sum(F.when(observed, cents)).alias("_cents"),
        F.max(F.when(observed, F.col("maintenance"))).alias("max_maintenance"),
        F.stddev_samp(F.when(observed, F.col("maintenance"))).alias("_std"),
        F.min(F.when(observed, b)).alias("_last"),
        F.max(F.when(observed, b)).alias("_first"),
        window_count(b < 3).alias("active_months_last3m"),
        window_cents(b < 3).alias("_c3"),
        window_count(b < 6).alias("active_months_last6m"),
        window_cents(b < 6).alias("_c6"),
        window_count(b >= 9).alias("active_months_early9m"),
        window_cents(b >= 9).alias("_ce9"),
        window_count(b < 9).alias("active_months_late9m"),
        window_cents(b < 9).alias("_cl9"),
        F.count_if(b < 0).alias("_outcome_months"),
    )
    agg = agg.where(F.col("frequency") > 0)
    tenure = F.col("_first") + F.lit(1)
    maint_early, maint_late = _money(F.col("_ce9")), _money(F.col("_cl9"))
    return agg.select(
        *keys,
        "frequency",
        round_half_even(_money(F.col("_cents")), 2).alias("monetary"),
        round_half_even(_money(F.col("_cents")) / F.col("frequency"), 2).alias("avg_maintenance"),
        round_half_even("max_maintenance", 2).alias("max_maintenance"),
        round_half_even(F.coalesce(F.col("_std"), F.lit(0.0)), 2).alias("std_maintenance"),
        F.col("_last").cast("long").alias("recency_months"),
        tenure.cast("long").alias("tenure_months"),
        round_half_even(F.col("frequency") / tenure, 3).alias("active_density"),
        "active_months_last3m",
        _money(F.col("_c3")).alias("maint_last3m"),
        "active_months_last6m",
        _money(F.col("_c6")).alias("maint_last6m"),
        "active_months_early9m",
        maint_early.alias("maint_early9m"),
        "active_months_late9m",
        maint_late.alias("maint_late9m"),
        round_half_even(safe_divide(maint_late + F.lit(1.0), maint_early + F.lit(1.0)), 3).alias("maint_trend_ratio"),
        round_half_even(
            safe_divide(F.col("active_months_late9m") + F.lit(1), F.col("active_months_early9m") + F.lit(1)), 3
        ).alias("active_trend_ratio"),
        F.when(F.col("_outcome_months") == 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("churned"),
    )


def vehicle_features(activity: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """RFM, trend and label columns per vehicle with at least one observation month."""
    rows = month_window(activity, cfg.observe_start, cfg.outcome_end)
    rows = rows.where((F.col("month") <= F.lit(cfg.observe_end)) | (F.col("month") >= F.lit(cfg.outcome_start)))
    back = F.lit(month_index(cfg.observe_end)) - month_to_index("month")
    return _activity_features(rows.select("vehicle_id", "maintenance", back.alias("_back")), ["vehicle_id"])


RFM_COLUMNS = (
    "vehicle_id",
    "frequency",
    "monetary",
    "avg_maintenance",
    "max_maintenance",
    "std_maintenance",
    "recency_months",
    "tenure_months",
    "active_density",
)
TREND_COLUMNS = (
    "vehicle_id",
    "active_months_last3m",
    "maint_last3m",
    "active_months_last6m",
    "maint_last6m",
    "active_months_early9m",
    "maint_early9m",
    "active_months_late9m",
    "maint_late9m",
    "maint_trend_ratio",
    "active_trend_ratio",
)
ATTRIBUTE_COLUMNS = ("segment", "model_year", "city_id", "purchase_price", "fuel_type", "brand")
CHURN_FEATURE_COLUMNS = RFM_COLUMNS + (
    "active_months_last3m",
    "maint_last3m",
    "active_months_last6m",
    "maint_last6m",
    "maint_trend_ratio",
    "active_trend_ratio",
) + ATTRIBUTE_COLUMNS + ("churned",)


def churn_features(features: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per observed vehicle: RFM and trend features, its attributes and the churn label.

    The vehicles are never broadcast: a small file of them takes many times its size in the driver's memory.
    """
    v = vehicles.select("vehicle_id", *ATTRIBUTE_COLUMNS)
    return features.join(v.hint("merge"), "vehicle_id", "inner").select(*CHURN_FEATURE_COLUMNS)


def rolling_rfm_snapshots(activity: DataFrame, first_anchor: str, last_anchor: str, observe_months: int = 18, outcome_months: int = 8) -> DataFrame:
    """Recency, frequency, spend, tenure and churn label per vehicle for every anchor month.

    The months of a vehicle meet in one sorted array, at most one entry per month, and every anchor is answered from
    it. Vehicle-months are neither copied to their anchors nor shuffled or held as such copies.
    """
    lo, hi = month_index(first_anchor), month_index(last_anchor)
    rows = activity.select("vehicle_id", month_to_index("month").alias("idx"), _cents(F.col("maintenance")).alias("cents"))
    rows = rows.where(F.col("idx").between(lo - observe_months + 1, hi + outcome_months))
    vehicles = rows.groupBy("vehicle_id").agg(F.sort_array(F.collect_list(F.struct("idx", "cents"))).alias("_months"))
    first, last = F.col("_months")[0]["idx"], F.element_at("_months", -1)["idx"]
    anchors = F.filter(F.sequence(F.lit(lo), F.lit(hi)), lambda a: a.between(first, last + observe_months - 1))
    anchor = F.col("_anchor")
    seen = vehicles.select("vehicle_id", "_months", F.explode(anchors).alias("_anchor")).select(
        "vehicle_id",
        "_anchor",
        F.filter("_months", lambda m: m["idx"].between(anchor - observe_months + 1, anchor)).alias("_seen"),
        F.exists("_months", lambda m: m["idx"].between(anchor + 1, anchor + outcome_months)).alias("_returns"),
    ).where(F.size("_seen") > 0)
    cents = F.aggregate("_seen", F.lit(0).cast("long"), lambda total, m: total + m["cents"])
    return seen.select(
        index_to_month(anchor).alias("anchor_month"),
        "vehicle_id",
        (anchor - F.element_at("_seen", -1)["idx"]).cast("long").alias("recency_months"),
        F.size("_seen").cast("long").alias("frequency"),
        round_half_even(_money(cents), 2).alias("monetary"),
        (anchor - F.col("_seen")[0]["idx"] + F.lit(1)).cast("long").alias("tenure_months"),
        F.when(F.col("_returns"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("churned"),
    )


DESCRIBE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe_rfm(features: DataFrame, columns=("recency_months", "frequency", "monetary")) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, 2 decimals, one row per statistic."""
    spark = features.sparkSession
    agg = features.agg(
        *[F.count(c).cast("double").alias(f"count|{c}") for c in columns],
        *[money_mean(c).alias(f"mean|{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"std|{c}") for c in columns],
        *[F.min(c).cast("double").alias(f"min|{c}") for c in columns],
        *[F.max(c).cast("double").alias(f"max|{c}") for c in columns],
    ).first()
    quartiles = {c: exact_quantiles(features, c, [0.25, 0.5, 0.75]) for c in columns}
    rows = []
    for stat in DESCRIBE_STATS:
        vals = []
        for c in columns:
            if stat in ("25%", "50%", "75%"):
                vals.append(quartiles[c][("25%", "50%", "75%").index(stat)])
            else:
                vals.append(agg[f"{stat}|{c}"])
        rows.append((stat, *[None if v is None else float(v) for v in vals]))
    schema = "stat string, " + ", ".join(f"{c} double" for c in columns)
    # eight rows of already aggregated scalars
    out = spark.createDataFrame(rows, schema)
    return out.select("stat", *[round_half_even(c, 2).alias(c) for c in columns])


def churn_overview(features: DataFrame) -> DataFrame:
    """Vehicles, churn rate and mean R, F, M for all, churned and retained vehicles."""
    churned = F.col("churned") == 1
    retained = F.col("churned") == 0

    def stats(prefix: str, cond: Column | None) -> list[Column]:
        def pick(c):
            return F.col(c) if cond is None else F.when(cond, F.col(c))

        return [
            (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(f"{prefix}_vehicles"),
            F.avg(pick("churned").cast("double")).alias(f"{prefix}_rate"),
            round_half_even(F.avg(pick("recency_months")), 2).alias(f"{prefix}_r"),
            round_half_even(F.avg(pick("frequency")), 2).alias(f"{prefix}_f"),
            round_half_even(money_mean(pick("monetary")), 2).alias(f"{prefix}_m"),
        ]

    one = features.agg(*stats("all", None), *stats("churned", churned), *stats("retained", retained))
    stack = ", ".join(
        f"'{g}', {g}_vehicles, {g}_rate, {g}_r, {g}_f, {g}_m" for g in ("all", "churned", "retained")
    )
    return one.selectExpr(
        f"stack(3, {stack}) AS (`group`, vehicles, churn_rate, avg_recency, avg_frequency, avg_monetary)"
    )


MODEL_FEATURE_COLUMNS = (
    "vehicle_id",
    "recency_months",
    "frequency",
    "log_monetary",
    "avg_maintenance",
    "max_maintenance",
    "vehicle_age",
    "purchase_price",
    "city_fleet_size",
    "segment",
    "fuel_type",
    "churned",
)


def prepare_churn_features(features: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Model-ready rows: vehicle age, log spend, home-city fleet size, filled categoricals, no missing numerics.

    The fleet size per home city is an aggregate over a bounded city set joined back as a broadcast.
    """
    anchor_year = int(cfg.observe_end.split("-")[0])
    fleet = features.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("city_fleet_size")
    )
    out = features.join(F.broadcast(fleet), "city_id", "left")
    out = out.withColumns(
        {
            "vehicle_age": (F.lit(anchor_year) - F.col("model_year")).cast("long"),
            "log_monetary": F.when(F.col("monetary") > -1, F.log1p("monetary")),
            "segment": F.coalesce(F.col("segment"), F.lit("Unknown")),
            "fuel_type": F.coalesce(F.col("fuel_type"), F.lit("Unknown")),
        }
    )
    required = list(RFM_PLUS_TREND_FEATURES) + ["churned"]
    keep = out.dropna(subset=required)
    return keep


def model_feature_view(prepared: DataFrame) -> DataFrame:
    return prepared.select(*MODEL_FEATURE_COLUMNS)
