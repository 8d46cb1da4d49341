"""Rental market operations: how late cars come back and how often a late return hits the next rental."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_spark.functions.numerics import round_half_even, safe_divide


def rental_delay_profile(activity: DataFrame) -> DataFrame:
    """Per checkin type: return delays of ended rentals, and the share of chained rentals whose
    previous rental came back later than the planned gap between the two.

    ``activity`` is the stored rental table (each rental once). The chain is an equi-join of a
    rental to its previous rental by id; ids that match no rental drop out of the chain counts.
    """
    ended = activity.where((F.col("state") == "ended") & F.col("delay_at_checkout_in_minutes").isNotNull())
    delay = F.col("delay_at_checkout_in_minutes")
    delays = ended.groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("ended_rentals"),
        round_half_even(F.avg(F.when(delay > 0, 1.0).otherwise(0.0)), 3).alias("late_share"),
        round_half_even(F.avg(delay), 2).alias("avg_delay"),
        F.median(delay).alias("median_delay"),
    )
    previous = activity.select(
        F.col("rental_id").alias("previous_ended_rental_id"), F.col("delay_at_checkout_in_minutes").alias("_prev_delay")
    )
    chained = activity.where(
        F.col("previous_ended_rental_id").isNotNull() & F.col("time_delta_with_previous_rental_minutes").isNotNull()
    ).join(previous, "previous_ended_rental_id", "inner")
    chained = chained.where(F.col("_prev_delay").isNotNull())
    hits = chained.groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("chained_rentals"),
        F.count_if(F.col("_prev_delay") > F.col("time_delta_with_previous_rental_minutes")).alias("_hit"),
    )
    out = delays.join(hits, "checkin_type", "full")
    return out.select(
        "checkin_type",
        F.coalesce("ended_rentals", F.lit(0)).cast("long").alias("ended_rentals"),
        "late_share",
        "avg_delay",
        "median_delay",
        F.coalesce("chained_rentals", F.lit(0)).cast("long").alias("chained_rentals"),
        round_half_even(safe_divide("_hit", "chained_rentals"), 3).alias("impacted_share"),
    ).orderBy("checkin_type")


BUFFER_STEPS = tuple(range(30, 721, 30))


def rental_buffer_tradeoff(rentals: DataFrame) -> DataFrame:
    """For each minimum gap between two rentals of a car: rentals it rules out and late-return conflicts it avoids.

    ``rentals`` holds each rental once. A rental is in conflict if its predecessor came back later than the
    planned gap between the two. Rentals are counted once per gap class, and every minimum gap sums the
    classes below it.
    """
    gap = F.col("time_delta_with_previous_rental_minutes")
    previous = rentals.select(F.col("rental_id").alias("previous_ended_rental_id"), F.col("delay_at_checkout_in_minutes").alias("_late"))
    known = rentals.select("previous_ended_rental_id", "checkin_type", gap.alias("_gap")).join(previous, "previous_ended_rental_id", "left")
    step = BUFFER_STEPS[0]
    # the smallest minimum gap that rules a rental out; a null gap is never ruled out
    ruled_out = F.when(F.col("_gap").isNotNull(), F.greatest((F.floor(F.col("_gap") / step) + 1) * step, F.lit(step)))
    classes = known.groupBy(ruled_out.alias("_from"), (F.col("checkin_type") == "connect").alias("_connect")).agg(
        F.count(F.lit(1)).alias("_rentals"), F.count_if(F.col("_late") > F.col("_gap")).alias("_conflicts")
    )
    scopes = F.when(F.col("_connect"), F.array(F.lit("all"), F.lit("connect"))).otherwise(F.array(F.lit("all")))
    classes = classes.withColumn("scope", F.explode(scopes))
    grid = rentals.sparkSession.createDataFrame([(s, m) for s in ("all", "connect") for m in BUFFER_STEPS], "scope string, min_gap_minutes int")
    below = F.col("_from") <= F.col("min_gap_minutes")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return grid.join(classes, "scope", "left").groupBy("scope", "min_gap_minutes").agg(
        total("_rentals").alias("rentals"),
        total(F.when(below, F.col("_rentals"))).alias("blocked_rentals"),
        total("_conflicts").alias("conflicts"),
        total(F.when(below, F.col("_conflicts"))).alias("avoided_conflicts"),
    ).orderBy("scope", "min_gap_minutes")
