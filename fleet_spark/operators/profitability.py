"""Total cost of ownership, the maintenance cap, estimated profit and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.functions.numerics import MONEY_SCALE, money_mean, money_units, round_half_even, round_half_up, safe_divide
from fleet_spark.operators.ranking import exact_quantiles


def monthly_tco(costs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle-month cost parts with the vehicle's segment, city, brand and model, and their total."""
    v = vehicles.select("vehicle_id", "segment", "city_id", "brand", "model")
    joined = costs.join(v, "vehicle_id", "inner")
    total = F.col("depreciation") + F.col("insurance") + F.col("maintenance") + F.col("parking")
    return joined.select(
        "vehicle_id",
        "month",
        "segment",
        "city_id",
        "brand",
        "model",
        "depreciation",
        "insurance",
        "maintenance",
        "parking",
        total.alias("total_cost"),
    )


def maintenance_cap_value(tco: DataFrame, quantile: float = 0.99, approximate: bool = False, accuracy: int = 10000):
    """The fleet-wide maintenance cap: exact interpolated quantile, or an approximate one on request."""
    if approximate:
        return tco.agg(F.percentile_approx("maintenance", quantile, accuracy)).first()[0]
    return exact_quantiles(tco, "maintenance", [quantile])[0]


def apply_maintenance_cap(tco: DataFrame, cap) -> DataFrame:
    """Adds capped maintenance and capped total cost for a given cap; null maintenance stays null."""
    cap_col = F.lit(cap).cast("double")
    capped = F.when(F.col("maintenance") > cap_col, cap_col).otherwise(F.col("maintenance"))
    return (
        tco.withColumn("maintenance_capped", capped)
        .withColumn(
            "total_cost_capped",
            F.col("depreciation") + F.col("insurance") + F.col("maintenance_capped") + F.col("parking"),
        )
        .withColumn("maintenance_cap", cap_col)
    )


def cap_maintenance_outliers(tco: DataFrame, quantile: float = 0.99, approximate: bool = False) -> DataFrame:
    """Caps vehicle-month maintenance at one fleet-wide quantile, keeping the raw amount."""
    return apply_maintenance_cap(tco, maintenance_cap_value(tco, quantile, approximate))


def add_profit_estimate(capped: DataFrame, benchmark: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Revenue = segment's monthly market rent x utilisation; profit = revenue - capped cost.

    The benchmark has one row per segment value, so it is broadcast.
    """
    b = benchmark.select("segment", "median_monthly_rent")
    joined = capped.join(F.broadcast(b), "segment", "left")
    revenue = F.col("median_monthly_rent") * F.lit(cfg.utilization)
    return joined.withColumn("est_monthly_revenue", revenue).withColumn(
        "est_monthly_profit", F.col("est_monthly_revenue") - F.col("total_cost_capped")
    ).drop("median_monthly_rent")


PROFIT_COLUMNS = (
    "vehicle_id",
    "month",
    "segment",
    "city_id",
    "depreciation",
    "maintenance_capped",
    "total_cost_capped",
    "est_monthly_revenue",
    "est_monthly_profit",
)


def _capped_means(rows: DataFrame) -> dict:
    """Means of capped maintenance, capped cost and profit, exact and independent of order.

    A capped row contributes the cap itself; every other part is a money value summed in
    exact integer units. So each mean is (integer sum / scale + capped rows x cap) / rows.
    """
    cap = F.max("maintenance_cap")
    capped = F.col("maintenance") > F.col("maintenance_cap")
    maint_units = F.when(~capped, money_units("maintenance")).otherwise(F.lit(0))
    fixed_units = money_units("depreciation") + money_units("insurance") + money_units("parking")

    def mean(present, units, sign=1.0):
        total = F.sum(F.when(present, units)) / F.lit(MONEY_SCALE) + F.lit(sign) * F.count_if(present & capped) * cap
        return total / F.count_if(present)

    has_maint = F.col("maintenance_capped").isNotNull()
    has_cost = F.col("total_cost_capped").isNotNull()
    has_profit = F.col("est_monthly_profit").isNotNull()
    return {
        "maintenance": mean(has_maint, maint_units),
        "total": mean(has_cost, fixed_units + maint_units),
        "profit": mean(has_profit, money_units("est_monthly_revenue") - fixed_units - maint_units, -1.0),
    }


def summarize_by_segment(profit: DataFrame) -> DataFrame:
    """Mean cost, revenue, profit and margin per benchmarked segment, lowest profit first."""
    rows = profit.where(F.col("est_monthly_revenue").isNotNull())
    m = _capped_means(rows)
    agg = rows.groupBy("segment").agg(
        F.count_distinct("vehicle_id").alias("vehicle_cnt"),
        F.count(F.lit(1)).alias("record_cnt"),
        round_half_even(money_mean("depreciation"), 2).alias("avg_depreciation"),
        round_half_even(m["maintenance"], 2).alias("avg_maintenance"),
        round_half_even(m["total"], 2).alias("avg_total_cost"),
        round_half_even(money_mean("est_monthly_revenue"), 2).alias("avg_est_revenue"),
        round_half_even(m["profit"], 2).alias("avg_est_profit"),
    )
    margin = round_half_even(safe_divide("avg_est_profit", "avg_est_revenue"), 3)
    return agg.withColumn("profit_margin", margin).orderBy(F.col("avg_est_profit").asc_nulls_last(), "segment")


def summarize_by_city(profit: DataFrame) -> DataFrame:
    """Mean capped cost and profit per home city over all vehicles, lowest profit first."""
    rows = profit.where(F.col("city_id").isNotNull())
    m = _capped_means(rows)
    agg = rows.groupBy("city_id").agg(
        F.count_distinct("vehicle_id").alias("vehicle_cnt"),
        round_half_even(m["maintenance"], 2).alias("avg_maintenance"),
        round_half_even(m["total"], 2).alias("avg_total_cost"),
        round_half_even(m["profit"], 2).alias("avg_est_profit"),
    )
    return agg.orderBy(F.col("avg_est_profit").asc_nulls_last(), "city_id")


def segment_profit_by_month(profit: DataFrame) -> DataFrame:
    """Mean capped cost, revenue and profit per benchmarked segment and month, in month order."""
    rows = profit.where(F.col("est_monthly_revenue").isNotNull())
    m = _capped_means(rows)
    agg = rows.groupBy("segment", "month").agg(
        F.count_distinct("vehicle_id").alias("vehicle_cnt"),
        round_half_even(m["total"], 2).alias("avg_total_cost"),
        round_half_even(money_mean("est_monthly_revenue"), 2).alias("avg_est_revenue"),
        round_half_even(m["profit"], 2).alias("avg_est_profit"),
    )
    return agg.orderBy("segment", "month")


def cost_breakdown_by_segment(profit: DataFrame) -> DataFrame:
    """Mean monthly cost structure per benchmarked segment; avg_other = insurance + parking."""
    rows = profit.where(F.col("est_monthly_revenue").isNotNull())
    m = _capped_means(rows)
    agg = rows.groupBy("segment").agg(
        round_half_even(money_mean("depreciation"), 2).alias("avg_depreciation"),
        round_half_even(m["maintenance"], 2).alias("avg_maintenance"),
        round_half_even(money_mean("insurance"), 2).alias("avg_insurance"),
        round_half_even(money_mean("parking"), 2).alias("avg_parking"),
    )
    return agg.withColumn("avg_other", F.col("avg_insurance") + F.col("avg_parking")).orderBy("segment")


def raw_cost_by_segment(tco: DataFrame) -> DataFrame:
    """Uncapped mean monthly cost per segment value (null is its own group), dearest first."""
    agg = tco.groupBy("segment").agg(
        F.count_distinct("vehicle_id").alias("vehicle_cnt"),
        round_half_up(money_mean("depreciation"), 2).alias("avg_depreciation"),
        round_half_up(money_mean("maintenance"), 2).alias("avg_maintenance"),
        round_half_up(money_mean("total_cost"), 2).alias("avg_total_cost"),
    )
    return agg.orderBy(F.col("avg_total_cost").desc_nulls_last(), F.col("segment").asc_nulls_last())


def top_cost_cities(tco: DataFrame, n: int = 20) -> DataFrame:
    """The n home cities (null is one group) with the highest uncapped mean cost per vehicle-month."""
    agg = tco.groupBy("city_id").agg(
        F.count_distinct("vehicle_id").alias("vehicle_cnt"),
        round_half_up(money_mean("total_cost"), 2).alias("avg_total_cost"),
        round_half_up(money_mean("maintenance"), 2).alias("avg_maintenance"),
    )
    top = agg.orderBy(F.col("avg_total_cost").desc_nulls_last(), F.col("city_id").asc_nulls_last()).limit(n)
    # at most n rows remain, so a single-partition rank over them is cheap
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("avg_total_cost").desc_nulls_last(), F.col("city_id").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "city_id", "vehicle_cnt", "avg_total_cost", "avg_maintenance"
    ).orderBy("rank")


def profit_extremes(segments: DataFrame, cities: DataFrame) -> DataFrame:
    """Best and worst segment and city by mean profit; ties go to the smaller name."""

    seg_rows = segments.where(F.col("avg_est_profit").isNotNull()).select(
        F.lit("segment").alias("scope"),
        F.col("segment").alias("name"),
        F.col("segment").alias("_skey"),
        F.lit(None).cast("long").alias("_ckey"),
        "avg_est_profit",
        "avg_total_cost",
        F.col("profit_margin").cast("double").alias("profit_margin"),
    )
    city_rows = cities.where(F.col("avg_est_profit").isNotNull()).select(
        F.lit("city").alias("scope"),
        F.col("city_id").cast("string").alias("name"),
        F.lit(None).cast("string").alias("_skey"),
        F.col("city_id").alias("_ckey"),
        "avg_est_profit",
        "avg_total_cost",
        F.lit(None).cast("double").alias("profit_margin"),
    )
    # at most one row per segment value and per city: a bounded table
    rows = seg_rows.unionByName(city_rows)
    best_w = Window.partitionBy("scope").orderBy(F.col("avg_est_profit").desc(), "_skey", "_ckey")
    worst_w = Window.partitionBy("scope").orderBy(F.col("avg_est_profit").asc(), "_skey", "_ckey")
    ranked = rows.withColumn("_best", F.row_number().over(best_w)).withColumn("_worst", F.row_number().over(worst_w))
    best = ranked.where(F.col("_best") == 1).withColumn("extreme", F.lit("best"))
    worst = ranked.where(F.col("_worst") == 1).withColumn("extreme", F.lit("worst"))
    cols = ["scope", "extreme", "name", "avg_est_profit", "avg_total_cost", "profit_margin"]
    return best.select(*cols).unionByName(worst.select(*cols)).orderBy(F.col("scope").desc(), "extreme")


def loss_making_segments(segments: DataFrame) -> DataFrame:
    """Benchmarked segments whose rounded mean profit is below zero, worst first."""
    return (
        segments.where(F.col("avg_est_profit") < 0)
        .select("segment", "avg_est_profit", "avg_total_cost", "avg_est_revenue")
        .orderBy("avg_est_profit", "segment")
    )


def profit_gap_by_city(profit: DataFrame) -> DataFrame:
    """Why each home city's mean profit differs from the fleet's, as four effects that add up to the gap.

    The mix effect is what the city's segments earn fleet-wide; the others compare its parking, repairs and
    depreciation with the fleet's mean in the same segments. Revenue and insurance are equal within a
    segment. Rows are summed per city and segment first; all else runs over those few rows.
    """
    parts = {"profit": "est_monthly_profit", "parking": "parking", "maintenance": "maintenance_capped", "depreciation": "depreciation"}
    rows = profit.where("est_monthly_profit is not null and city_id is not null")
    cells = rows.groupBy("city_id", "segment").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(k) for k, c in parts.items()])
    fleet, segment = Window.partitionBy(F.lit(0)), Window.partitionBy("segment")
    usual = {k: F.col("n") * F.sum(k).over(segment) / F.sum("n").over(segment) for k in parts}
    cells = cells.select("*", *[c.alias(f"usual_{k}") for k, c in usual.items()], (F.sum("profit").over(fleet) / F.sum("n").over(fleet)).alias("fleet_mean"))
    mean = lambda c: F.sum(c) / F.sum("n")
    effect = lambda k: (mean(f"usual_{k}") - mean(k)).alias(f"{k}_effect")
    return cells.groupBy("city_id").agg(
        F.sum("n").alias("vehicle_months"),
        (mean("profit") - F.max("fleet_mean")).alias("gap"),
        (mean("usual_profit") - F.max("fleet_mean")).alias("mix_effect"),
        *[effect(k) for k in list(parts)[1:]],
    ).orderBy("gap", "city_id")


def vehicle_cost_audit(profit: DataFrame) -> DataFrame:
    """Vehicles that cost more than they earn, largest loss first.

    ``incident`` marks those that lose money only through repairs above the cap, ``persistent`` the others.
    """
    vehicles = profit.where("est_monthly_profit is not null").groupBy("vehicle_id").agg(
        F.any_value("segment").alias("segment"),
        F.any_value("city_id").alias("city_id"),
        F.count(F.lit(1)).alias("months"),
        F.sum("est_monthly_revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_cost_capped").alias("_capped"),
        F.count_if(F.col("maintenance") > F.col("maintenance_cap")).alias("months_over_cap"),
        F.min(F.struct(-F.col("maintenance"), "month"))["month"].alias("top_month"),
    )
    judged = vehicles.withColumn("loss", F.col("total_cost") - F.col("revenue")).withColumn("capped_loss", F.col("_capped") - F.col("revenue"))
    return judged.where("loss > 0").select(
        "vehicle_id", "segment", "city_id", "months", "revenue", "total_cost", "loss", "capped_loss", "months_over_cap", "top_month",
        F.when(F.col("capped_loss") <= 0, "incident").otherwise("persistent").alias("cause"),
    ).orderBy(F.col("loss").desc(), "vehicle_id")


# What each assumption drives, and whether more of it raises (1) or lowers (-1) profit.
SCENARIO_DRIVERS = {"utilization": ("est_monthly_revenue", 1), "purchase_price": ("depreciation", -1), "insurance": ("insurance", -1), "parking": ("parking", -1)}


def scenario_sensitivity(profit: DataFrame) -> DataFrame:
    """Mean profit per segment if one assumption is 20% lower or higher, and the factor at which it breaks even."""
    means = profit.where("est_monthly_profit is not null").groupBy("segment").agg(
        F.avg("est_monthly_profit").alias("base_profit"), *[F.avg(c).alias(k) for k, (c, _) in SCENARIO_DRIVERS.items()]
    )
    each = F.explode(F.array(*[
        F.struct(F.lit(k).alias("parameter"), F.col(k).alias("monthly_amount"), F.lit(sign).alias("sign"))
        for k, (_, sign) in SCENARIO_DRIVERS.items()
    ])).alias("p")
    rows = means.select("segment", "base_profit", each).select("segment", "base_profit", "p.*")
    change = F.col("sign") * F.col("monthly_amount")
    return rows.select(
        "segment", "parameter", "monthly_amount", "base_profit",
        (F.col("base_profit") - 0.2 * change).alias("profit_minus20"),
        (F.col("base_profit") + 0.2 * change).alias("profit_plus20"),
        (1 - safe_divide("base_profit", change)).alias("breakeven_factor"),
    ).orderBy("segment", "parameter")
