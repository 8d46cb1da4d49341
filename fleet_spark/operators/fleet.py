"""The fleet over time: who is in service, how long vehicles stay, and which models cost most in repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.functions.months import index_to_month, month_to_index
from fleet_spark.functions.numerics import safe_divide
from fleet_spark.operators.features import month_index

SERVICE_MONTHS = 8  # a vehicle without an invoice for this many months is no longer in service


def fleet_balance(activity: DataFrame, first: str, last: str) -> DataFrame:
    """Vehicles in service per home city at the start and end of each month, and how many joined, came back or left.

    A vehicle is in service in the months of its invoices and the seven after each. Only the months in which that
    changes are counted; running sums over the months of a city give the stock.
    """
    lo, hi = month_index(first), month_index(last)
    order = Window.partitionBy("vehicle_id").orderBy("_at")  # at most one row per month
    rows = activity.select("vehicle_id", "city_id", month_to_index("month").alias("_at"))
    rows = rows.withColumn("_before", F.lag("_at").over(order)).withColumn("_next", F.lead("_at").over(order))
    started = F.col("_before").isNull() | (F.col("_at") - F.col("_before") > SERVICE_MONTHS)
    ended = F.col("_next").isNull() | (F.col("_next") - F.col("_at") > SERVICE_MONTHS)
    event = lambda at, joined, returned, left: F.struct(at.alias("at"), joined.alias("joined"), returned.alias("returned"), left.alias("left_fleet"))
    zero, one, new = F.lit(0), F.lit(1), F.col("_before").isNull().cast("int")
    events = F.array_compact(F.array(
        F.when(started, event(F.col("_at"), new, 1 - new, zero)),
        F.when(ended, event(F.col("_at") + SERVICE_MONTHS, zero, zero, one)),
    ))
    changes = rows.select("city_id", F.explode(events).alias("e")).select("city_id", F.greatest("e.at", F.lit(lo - 1)).alias("at"), "e.joined", "e.returned", "e.left_fleet")
    months = F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    grid = activity.select("city_id").distinct().select("city_id", months.alias("at"), *[zero.alias(c) for c in ("joined", "returned", "left_fleet")])
    sums = changes.where(F.col("at") <= hi).unionByName(grid).groupBy("city_id", "at").agg(*[F.sum(c).alias(c) for c in ("joined", "returned", "left_fleet")])
    change = F.col("joined") + F.col("returned") - F.col("left_fleet")
    stock = F.sum(change).over(Window.partitionBy("city_id").orderBy("at"))
    return sums.withColumn("closing", stock).where(F.col("at") >= lo).select(
        "city_id", index_to_month("at").alias("month"), (F.col("closing") - change).alias("opening"), "joined", "returned", "left_fleet", "closing"
    ).orderBy("city_id", "month")


def lifetime_curve(activity: DataFrame, last: str, last_known: str) -> DataFrame:
    """Estimated share of each segment's vehicles that stay longer than t months, those still in service included.

    Vehicles silent since ``last_known`` have left; for the others only that they stayed until then is known
    (the product-limit estimate). After the first count there is one row per segment and duration.
    """
    known = month_index(last_known)
    at = month_to_index("month")
    vehicles = activity.where(F.col("month") <= last).groupBy("vehicle_id").agg(
        F.any_value("segment").alias("segment"), F.min(at).alias("_first"), F.max(at).alias("_last")
    ).where(F.col("_first") <= known)
    gone = F.col("_last") <= known
    counted = vehicles.groupBy("segment", (F.least("_last", F.lit(known)) - F.col("_first")).cast("int").alias("months_in_fleet")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(gone).alias("left_fleet")
    )
    every = counted.groupBy("segment").agg(F.max("months_in_fleet").alias("most")).select(
        "segment", F.explode(F.sequence(F.lit(0), F.col("most"))).alias("months_in_fleet"), F.lit(0).alias("n"), F.lit(0).alias("left_fleet")
    )
    rows = counted.unionByName(every).groupBy("segment", "months_in_fleet").agg(F.sum("n").alias("n"), F.sum("left_fleet").alias("left_fleet"))
    onward = Window.partitionBy("segment").orderBy(F.col("months_in_fleet").desc())
    upto = Window.partitionBy("segment").orderBy("months_in_fleet")
    rows = rows.withColumn("at_risk", F.sum("n").over(onward))
    return rows.select(
        "segment", "months_in_fleet", "at_risk", "left_fleet", F.product(1 - F.col("left_fleet") / F.col("at_risk")).over(upto).alias("survival")
    ).orderBy("segment", "months_in_fleet")


def model_repair_index(capped: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Repair cost of each make and model against comparable vehicle-months of the fleet: those of equal segment and age.

    A vehicle's months run from its first to its last one; months without a row cost nothing. They are kept as
    one row per vehicle and calendar year, since all months of a year are comparable with the same others.
    """
    at = month_to_index("month") - 1
    spans = capped.groupBy("vehicle_id").agg(F.min(at).alias("_from"), F.max(at).alias("_to"))
    costs = capped.groupBy("vehicle_id", F.floor(at / 12).alias("year")).agg(F.sum("maintenance_capped").alias("cost"))
    years = spans.select("vehicle_id", "_from", "_to", F.explode(F.sequence(F.floor(F.col("_from") / 12), F.floor(F.col("_to") / 12))).alias("year"))
    months = F.least("_to", F.col("year") * 12 + 11) - F.greatest("_from", F.col("year") * 12) + 1
    rows = years.withColumn("months", months).join(costs, ["vehicle_id", "year"], "left")
    rows = rows.join(vehicles.select("vehicle_id", "brand", "model", "segment", "model_year"), "vehicle_id")
    rows = rows.select("vehicle_id", "brand", "model", "segment", (F.col("year") - F.col("model_year")).alias("age"), "months", F.coalesce("cost", F.lit(0.0)).alias("cost"))
    usual = rows.groupBy(F.col("segment").alias("_segment"), F.col("age").alias("_age")).agg((F.sum("cost") / F.sum("months")).alias("_usual"))
    compared = rows.join(usual, F.col("segment").eqNullSafe(F.col("_segment")) & F.col("age").eqNullSafe(F.col("_age")))
    each = compared.where("brand is not null and model is not null").groupBy("brand", "model", "vehicle_id").agg(
        F.sum("months").alias("months"), F.sum("cost").alias("actual"), F.sum(F.col("months") * F.col("_usual")).alias("expected")
    )
    models = each.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("months").alias("vehicle_months"), F.sum("actual").alias("actual_cost"), F.sum("expected").alias("expected_cost")
    )
    models = models.withColumn("repair_index", F.when(F.col("expected_cost") > 0, safe_divide("actual_cost", "expected_cost")))
    off = F.pow(F.col("actual") - F.col("repair_index") * F.col("expected"), 2)
    spread = each.join(models.select("brand", "model", "repair_index"), ["brand", "model"]).groupBy("brand", "model").agg(F.sum(off).alias("_off"))
    n = F.col("vehicles")
    error = F.sqrt(safe_divide(n, n - 1) * F.col("_off")) / F.col("expected_cost")
    return models.join(spread, ["brand", "model"]).select(
        "brand", "model", "vehicles", "vehicle_months", "actual_cost", "expected_cost", "repair_index",
        F.when(F.col("repair_index").isNotNull(), error).alias("index_error"),
    )
