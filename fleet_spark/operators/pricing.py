"""Rent factor analysis on market listings: cleaning, rank correlation and factor tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, EQUIPMENT_FLAGS, Scenario
from fleet_spark.functions.numerics import round_half_even, safe_divide
from fleet_spark.operators.ranking import cumulative_sums, exact_quantiles, materialize

MILEAGE_BINS = ("Q1_low", "Q2", "Q3", "Q4_high")


def present_flags(listings: DataFrame) -> list[str]:
    return [f for f in EQUIPMENT_FLAGS if f in listings.columns]


def mileage_quartile_edges(clean: DataFrame) -> list:
    """Exact 0.25, 0.5 and 0.75 quantiles of the kept mileages."""
    return exact_quantiles(clean, "mileage", [0.25, 0.5, 0.75])


def mileage_bin_column(edges: Sequence) -> F.Column:
    """Right-closed quartile bins: Q1_low if <= q1, Q2 if <= q2, Q3 if <= q3, else Q4_high."""
    q1, q2, q3 = (F.lit(e).cast("double") for e in edges)
    m = F.col("mileage")
    return (
        F.when(m <= q1, F.lit("Q1_low")).when(m <= q2, F.lit("Q2")).when(m <= q3, F.lit("Q3")).otherwise(F.lit("Q4_high"))
    )


def filter_pricing(listings: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Listings fit for price analysis: 0 < rent < 500, mileage >= 0, power > 0 (nulls dropped)."""
    price = F.col("rental_price_per_day")
    return listings.where(
        (price > F.lit(cfg.price_min))
        & (price < F.lit(cfg.price_max))
        & (F.col("mileage") >= 0)
        & (F.col("engine_power") > 0)
    )


def clean_pricing(listings: DataFrame, cfg: Scenario = DEFAULT, edges: Sequence | None = None) -> DataFrame:
    """Cleaned listings with log mileage, mileage quartile bin, 0/1 flags and equipment score.

    The quartile edges are three scalars computed once over the kept listings; the score
    exists only when all seven flags are present in the source.
    """
    kept = filter_pricing(listings, cfg)
    flags = present_flags(listings)
    if edges is None:
        edges = mileage_quartile_edges(kept)
    out = kept
    for f in flags:
        out = out.withColumn(f, F.col(f).cast("int"))
    out = out.withColumn("log_mileage", F.log1p("mileage"))
    out = out.withColumn("mileage_bin", mileage_bin_column(edges) if edges[0] is not None else F.lit(None).cast("string"))
    if len(flags) == len(EQUIPMENT_FLAGS):
        score = F.lit(0)
        for f in flags:
            score = score + F.col(f)
        out = out.withColumn("config_score", score.cast("int"))
    return out


CORRELATION_VARIABLES = ("rental_price_per_day", "mileage", "log_mileage", "engine_power", "config_score")


FEW_VALUES = 10_000


def average_ranks(df: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
    """Per row, the rank of each variable with ties sharing the mean of their ranks (nulls unranked).

    All variables are ranked in one distributed pass: values are unpivoted, counted per
    distinct value, and a running count per variable in value order gives each value's
    rank range. Only the distinct-value table is range-partitioned. Ranks of variables with
    few values, each of which many rows share, are broadcast; the others are joined by value.
    """
    wide = df.select(key, *[F.col(v).cast("double").alias(v) for v in variables])
    long = wide.unpivot(key, list(variables), "variable", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("cnt"))
    running = cumulative_sums(counts, [("value", True)], {"upto": F.col("cnt")}, group_by=["variable"])
    ranks = materialize(running.select("variable", "value", (F.col("upto") - F.col("cnt") + (F.col("cnt") + 1) / 2.0).alias("rank")))
    values = {r[0]: r[1] for r in ranks.groupBy("variable").count().collect()}
    for v in variables:
        ranked = ranks.where(F.col("variable") == v).select(F.col("value").alias(v), F.col("rank").alias(f"_{v}"))
        wide = wide.join(F.broadcast(ranked) if values.get(v, 0) <= FEW_VALUES else ranked, v, "left")
    return wide.select(key, *[F.col(f"_{v}").alias(v) for v in variables])


def spearman_matrix(clean: DataFrame, key: str = "listing_id") -> DataFrame:
    """Spearman correlation matrix (3 decimals) of rent, mileage, log mileage, power and score."""
    variables = [v for v in CORRELATION_VARIABLES if v in clean.columns]
    ranks = average_ranks(clean, key, variables)
    pairs = []
    for a in variables:
        for b in variables:
            cov = F.covar_pop(a, b)
            den = F.stddev_pop(a) * F.stddev_pop(b)
            pairs.append(round_half_even(safe_divide(cov, den), 3).alias(f"{a}|{b}"))
    wide = ranks.agg(*pairs)
    rows = None
    for a in variables:
        row = wide.select(F.lit(a).alias("feature"), *[F.col(f"`{a}|{b}`").alias(b) for b in variables])
        rows = row if rows is None else rows.unionByName(row)
    return rows


def categorical_summary(clean: DataFrame, column: str) -> DataFrame:
    """Count, mean, median and sample deviation of rent per value of a column, highest median first."""
    rent = F.col("rental_price_per_day")
    agg = (
        clean.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count(F.lit(1)).alias("count"),
            round_half_even(F.avg(rent), 2).alias("avg_rent"),
            round_half_even(F.median(rent), 2).alias("median_rent"),
            round_half_even(F.stddev_samp(rent), 2).alias("std_rent"),
        )
    )
    return agg.orderBy(F.col("median_rent").desc(), column)


def config_factor_lift(clean: DataFrame) -> DataFrame:
    """Median rent with and without each equipment option, and its lift over the overall median."""
    flags = [f for f in EQUIPMENT_FLAGS if f in clean.columns]
    if not flags:
        schema = "feature string, value string, count bigint, median_rent double, lift_vs_overall double"
        return clean.sparkSession.createDataFrame([], schema)
    long = clean.select("rental_price_per_day", *flags).unpivot(
        "rental_price_per_day", flags, "feature", "flag"
    ).where(F.col("flag").isNotNull())
    long = long.withColumn("value", F.when(F.col("flag") == 1, F.lit("yes")).otherwise(F.lit("no")))
    groups = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count"), F.median("rental_price_per_day").alias("_median")
    )
    overall = clean.agg(F.median("rental_price_per_day").alias("_overall"))
    out = groups.crossJoin(F.broadcast(overall)).select(
        "feature",
        "value",
        "count",
        round_half_even("_median", 2).alias("median_rent"),
        round_half_even(F.col("_median") - F.col("_overall"), 2).alias("lift_vs_overall"),
    )
    return out.orderBy(F.col("lift_vs_overall").desc(), "feature", "value")


def top_price_drivers(corr: DataFrame, car_types: DataFrame, lift: DataFrame) -> DataFrame:
    """Top three numeric correlations with rent, dearest and cheapest body type, top equipment option."""
    target = "rental_price_per_day"
    numeric = corr.where(F.col("feature") != target).select(F.col("feature").alias("name"), F.col(target).alias("value"))
    w_num = Window.partitionBy(F.lit(0)).orderBy(F.abs("value").desc_nulls_last(), "name")
    numeric = numeric.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w_num)).where(F.col("rank") <= 3)
    numeric = numeric.select(F.lit("numeric").alias("kind"), F.col("rank").cast("int"), "name", "value")
    ct = car_types.select(F.col("car_type").alias("name"), F.col("median_rent").alias("value")).where(F.col("value").isNotNull())
    dear = ct.withColumn("_r", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("value").desc(), "name")))
    cheap = ct.withColumn("_r", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("value").asc(), "name")))
    dear = dear.where(F.col("_r") == 1).select(F.lit("dearest_car_type").alias("kind"), F.lit(1).alias("rank"), "name", "value")
    cheap = cheap.where(F.col("_r") == 1).select(F.lit("cheapest_car_type").alias("kind"), F.lit(1).alias("rank"), "name", "value")
    eq = lift.where(F.col("lift_vs_overall").isNotNull()).withColumn(
        "_r",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("lift_vs_overall").desc(), "feature", "value")),
    )
    eq = eq.where(F.col("_r") == 1).select(
        F.lit("top_equipment").alias("kind"),
        F.lit(1).alias("rank"),
        F.concat("feature", F.lit("="), "value").alias("name"),
        F.col("lift_vs_overall").alias("value"),
    )
    out = numeric.unionByName(dear).unionByName(cheap).unionByName(eq)
    return out.select("kind", F.col("rank").cast("int").alias("rank"), "name", F.col("value").cast("double").alias("value"))


def approx_mileage_quartiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartile edges from an approximate quantile sketch and exact bin counts under those edges."""
    edges = clean.agg(F.percentile_approx("mileage", [0.25, 0.5, 0.75], accuracy).alias("e")).first()["e"]
    spark = clean.sparkSession
    if edges is None:
        edges = [None, None, None]
    labels = spark.createDataFrame(
        [(b, (float(edges[i]) if i < 3 and edges[i] is not None else None), i) for i, b in enumerate(MILEAGE_BINS)],
        "mileage_bin string, upper_edge double, _order int",
    )
    if edges[0] is None:
        counts = spark.createDataFrame([], "mileage_bin string, listings bigint")
    else:
        counts = clean.select(mileage_bin_column(edges).alias("mileage_bin")).groupBy("mileage_bin").agg(
            F.count(F.lit(1)).alias("listings")
        )
    out = labels.join(counts, "mileage_bin", "left").select(
        "mileage_bin", "upper_edge", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "_order"
    )
    return out.orderBy("_order").drop("_order")
