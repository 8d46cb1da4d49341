"""Invoice queries: lines entered twice, and maintenance cost that is not invoiced yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.operators import billing
from fleet_spark.session import scratch_path
from fleet_spark.sources.tables import read_invoices

CLOSE = "2023-09-01"


def double_entered_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that were probably entered twice under different ids, with the original line."""
    return billing.double_entries(read_invoices(spark, data_dir))


DOUBLE_ENTERED_INVOICES_SQL = """
WITH lines AS (
  SELECT DISTINCT invoice_id, CARID, InvoiceDate, GrandTotal, received_at FROM maintenance_invoices
  WHERE CARID IS NOT NULL AND InvoiceDate IS NOT NULL AND GrandTotal IS NOT NULL
),
placed AS (
  SELECT *, first_value(invoice_id) OVER w AS original, first_value(received_at) OVER w AS first_received
  FROM lines WINDOW w AS (PARTITION BY CARID, InvoiceDate, GrandTotal ORDER BY received_at, invoice_id)
)
SELECT invoice_id, original AS original_invoice_id, CARID AS vehicle_id, InvoiceDate AS invoice_date, GrandTotal AS amount,
  CAST((epoch_us(received_at) - epoch_us(first_received)) // 86400000000 AS INTEGER) AS days_later
FROM placed WHERE invoice_id <> original
"""


def close_month(spark: SparkSession, data_dir: str, out_dir: str, close: str = CLOSE) -> DataFrame:
    """Month-end job: writes the accrual of every invoice month as of ``close`` and returns it."""
    billing.maintenance_accrual(read_invoices(spark, data_dir), close).write.parquet(f"{out_dir}/maintenance_accrual")
    return spark.read.parquet(f"{out_dir}/maintenance_accrual")


def maintenance_accrual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance cost already incurred but not yet invoiced, per month, from how late earlier invoices arrived."""
    return close_month(spark, data_dir, scratch_path(spark, "month-end"))


MAINTENANCE_ACCRUAL_SQL = f"""
WITH lines AS (
  SELECT DISTINCT invoice_id, GrandTotal, (year(InvoiceDate) * 12 + month(InvoiceDate)) AS m,
    epoch_us(received_at) // 86400000000 AS day
  FROM maintenance_invoices
  WHERE GrandTotal IS NOT NULL AND InvoiceDate < TIMESTAMP '{CLOSE}' AND epoch_us(received_at) < epoch_us(TIMESTAMP '{CLOSE}')
),
cells AS (
  SELECT m, greatest(year(DATE '1970-01-01' + CAST(day AS INTEGER)) * 12 + month(DATE '1970-01-01' + CAST(day AS INTEGER)) - m, 0) AS lag,
    GrandTotal AS cost
  FROM lines
),
last AS (SELECT year(DATE '{CLOSE}' - 1) * 12 + month(DATE '{CLOSE}' - 1) AS m),
ks AS (SELECT unnest(range(0, (SELECT last.m - min(cells.m) FROM cells, last GROUP BY last.m))) AS k),
factors AS (
  SELECT k, coalesce(sum(cost) FILTER (WHERE lag <= k + 1) / nullif(coalesce(sum(cost) FILTER (WHERE lag <= k), 0), 0), 1) AS f
  FROM ks, last LEFT JOIN cells ON cells.m + k + 1 <= last.m GROUP BY k
),
months AS (SELECT cells.m, last.m - cells.m AS age, sum(cost) AS reported FROM cells, last GROUP BY ALL),
grown AS (
  SELECT months.m, age, reported, reported * coalesce(product(f), 1) AS expected
  FROM months LEFT JOIN factors ON k >= age GROUP BY months.m, age, reported
)
SELECT printf('%04d-%02d', (m - 1) // 12, (m - 1) % 12 + 1) AS month, CAST(age AS INTEGER) AS age_months, reported,
  expected AS expected_total, expected - reported AS accrual
FROM grown ORDER BY month
"""


BUDGET_STARTS = ("2022-09-01", "2023-09-01")


def plan_budget(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Budget job: writes each city's forecasts for a past and the coming year, and the error of the past one."""
    billing.monthly_budget(read_invoices(spark, data_dir), BUDGET_STARTS).write.parquet(f"{out_dir}/maintenance_budget")
    budget = spark.read.parquet(f"{out_dir}/maintenance_budget")
    error = budget.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("absolute_error"), F.sum("actual").alias("actual"))
    error.coalesce(1).write.json(f"{out_dir}/budget_error")
    return budget


def maintenance_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance spend of each workshop city for the next twelve months, with a one-year backtest."""
    return plan_budget(spark, data_dir, scratch_path(spark, "budget"))
