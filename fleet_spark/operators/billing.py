"""Checks and estimates on the invoice lines themselves: double entries, and cost that is not invoiced yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.functions.months import index_to_month, month_key, month_to_index
from fleet_spark.functions.numerics import safe_divide
from fleet_spark.operators.ranking import materialize


def utc_date(ts: str) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def double_entries(invoices: DataFrame) -> DataFrame:
    """Lines that repeat vehicle, time and amount of an earlier received one under another id, with that original.

    The earliest received line of a group (ties: lowest id) is its original. Groups are reduced to their
    original before they meet their lines again, so a group of any size stays spread over tasks; copies of
    a line under the same id cannot make a group and are dropped from the few lines that are left.
    """
    same = ["CARID", "InvoiceDate", "GrandTotal"]
    lines = invoices.select("invoice_id", *same, "received_at").dropna(subset=same)
    first = F.min(F.struct("received_at", "invoice_id"))
    groups = lines.groupBy(*same).agg(
        first["invoice_id"].alias("original_invoice_id"),
        first["received_at"].alias("_received"),
        (F.min("invoice_id") < F.max("invoice_id")).alias("_several"),
    )
    repeated = lines.join(groups.where("_several").drop("_several"), same).where("invoice_id != original_invoice_id")
    late = F.unix_micros("received_at") - F.unix_micros("_received")
    return repeated.select(
        "invoice_id",
        "original_invoice_id",
        F.col("CARID").alias("vehicle_id"),
        F.col("InvoiceDate").alias("invoice_date"),
        F.col("GrandTotal").alias("amount"),
        F.floor(late / F.lit(86_400_000_000)).cast("int").alias("days_later"),
    ).distinct()


def maintenance_accrual(invoices: DataFrame, close: str) -> DataFrame:
    """Cost per invoice month that was reported by ``close``, and what is still to come at the usual pace of reporting.

    ``close`` is the first day after the last month that counts. Costs are summed by month and reporting lag;
    the growth of all old enough months from lag k to k + 1 is the factor by which younger months are still
    expected to grow at that lag. From the sums on, there is at most one row per pair of months.
    """
    lines = invoices.select("invoice_id", "InvoiceDate", "GrandTotal", "received_at").distinct()
    day = F.lit(close).cast("date")
    last = month_to_index(month_key(F.date_sub(day, 1)))
    lines = lines.where(F.col("GrandTotal").isNotNull() & (F.col("InvoiceDate") < day.cast("timestamp_ntz")) & (utc_date("received_at") < day))
    month = month_to_index(month_key("InvoiceDate"))
    lag = F.greatest(month_to_index(month_key(utc_date("received_at"))) - month, F.lit(0))
    cells = lines.groupBy(month.alias("_month"), lag.alias("_lag")).agg(F.sum("GrandTotal").alias("_cost"))
    cells = cells.withColumn("_age", last - F.col("_month"))

    # factor k compares what the months older than k had reported by lag k + 1 and by lag k
    steps = cells.where("_age > 0").select("_lag", "_cost", F.explode(F.sequence(F.lit(0), F.col("_age") - 1)).alias("_k"))
    factors = steps.groupBy("_k").agg(
        F.sum(F.when(F.col("_lag") <= F.col("_k") + 1, F.col("_cost"))).alias("_after"),
        F.sum(F.when(F.col("_lag") <= F.col("_k"), F.col("_cost"))).alias("_before"),
    )
    growth = F.coalesce(safe_divide("_after", "_before"), F.lit(1.0))
    ahead = Window.partitionBy(F.lit(0)).orderBy(F.col("_k").desc())
    factors = factors.withColumn("_factor", growth).select(F.col("_k").alias("_age"), F.product("_factor").over(ahead).alias("_growth"))
    expected = cells.groupBy("_month", "_age").agg(F.sum("_cost").alias("reported")).join(factors, "_age", "left")
    total = F.col("reported") * F.coalesce("_growth", F.lit(1.0))
    return expected.select(
        index_to_month("_month").alias("month"),
        F.col("_age").cast("int").alias("age_months"),
        "reported",
        total.alias("expected_total"),
        (total - F.col("reported")).alias("accrual"),
    ).orderBy("month")


def monthly_budget(invoices: DataFrame, starts: Sequence[str]) -> DataFrame:
    """Forecast of each workshop city's maintenance spend for the twelve months from each of ``starts``, beside the actual spend.

    ``starts`` are first days of a month. A forecast knows only what was dated and received before its start: the
    city's mean month of the year before, times the growth of all cities' spend over the year before that. Actual
    spend counts every line; months from the last start on have none. A null city is a city of its own.
    """
    lines = invoices.select("invoice_id", "CityID", "InvoiceDate", "GrandTotal", "received_at").where("InvoiceDate is not null").distinct()
    month = month_to_index(month_key("InvoiceDate"))
    day = utc_date("received_at")
    known = F.size(F.filter(F.array(*[F.lit(s).cast("date") for s in starts]), lambda s: s > day))  # starts by which the line had come in
    spend = lines.groupBy(F.col("CityID").alias("city_id"), month.alias("_at"), known.alias("_known")).agg(F.sum(F.coalesce("GrandTotal", F.lit(0.0))).alias("spend"))
    spend = materialize(spend)  # one row per city, month and start at most
    out = None
    for k, start in enumerate(starts):
        first = F.lit(12 * int(start[:4]) + int(start[5:7]))
        year = lambda back: F.coalesce(F.sum(F.when((F.col("_known") >= len(starts) - k) & F.col("_at").between(first - 12 * back, first - 12 * back + 11), F.col("spend"))), F.lit(0.0))
        growth = spend.agg(year(1).alias("_new"), year(2).alias("_old"))
        growth = growth.select(F.when((F.col("_old") > 0) & (F.col("_new") > 0), F.col("_new") / F.col("_old")).otherwise(F.lit(1.0)).alias("_growth"))
        cities = spend.groupBy("city_id").agg((year(1) / 12).alias("_mean")).crossJoin(F.broadcast(growth))
        months = cities.select("city_id", F.explode(F.sequence(first, first + 11)).alias("_at"), (F.col("_mean") * F.col("_growth")).alias("forecast"))
        actual = F.lit(None).cast("double") if k == len(starts) - 1 else F.lit(0.0)
        months = months.withColumn("actual", actual)
        out = months if out is None else out.unionByName(months)
    spent = spend.select("city_id", "_at", F.lit(None).cast("double").alias("forecast"), F.col("spend").alias("actual"))
    rows = out.unionByName(spent).groupBy("city_id", "_at").agg(F.max("forecast").alias("forecast"), F.sum("actual").alias("actual"))
    last = F.lit(12 * int(starts[-1][:4]) + int(starts[-1][5:7]))
    return rows.where("forecast is not null").select(
        "city_id", index_to_month("_at").alias("month"), F.when(F.col("_at") < last, F.col("actual")).alias("actual"), "forecast"
    ).orderBy("city_id", "month")
