"""Queries on the fleet over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_spark.operators import fleet
from fleet_spark.plans import churn
from fleet_spark.plans.profitability import _profitability
from fleet_spark.plans.sqltext import CAPPED_CTES, STORE_CTES, with_ctes

FIRST_MONTH, LAST_MONTH, LAST_KNOWN = "2017-01", "2023-08", "2022-12"


def fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stocktake per home city: vehicles in service, and how many joined, came back or left."""
    return fleet.fleet_balance(churn.monthly_activity(spark, data_dir), FIRST_MONTH, LAST_MONTH)


_INDEX = "CAST(substr(month, 1, 4) AS BIGINT) * 12 + CAST(substr(month, 6, 2) AS BIGINT)"
_MONTH = "printf('%04d-%02d', (m - 1) // 12, (m - 1) % 12 + 1)"

FLEET_BALANCE_SQL = with_ctes(
    STORE_CTES,
    f"""
act AS (SELECT vehicle_id, v.city_id, {_INDEX} AS m FROM cost_monthly c JOIN vehicle_asset v USING (vehicle_id)),
months AS (SELECT unnest(range(2017 * 12 + 1, 2023 * 12 + 9)) AS m),
served AS (SELECT DISTINCT vehicle_id, city_id, a.m + k AS m FROM act a, (SELECT unnest(range(0, 8)) AS k)),
started AS (SELECT vehicle_id, min(m) AS first FROM act GROUP BY 1),
states AS (
  SELECT vehicle_id, city_id, m, 1 AS now, 0 AS before FROM served
  UNION ALL SELECT vehicle_id, city_id, m + 1, 0, 1 FROM served
),
both_months AS (SELECT vehicle_id, city_id, m, max(now) AS now, max(before) AS before FROM states GROUP BY ALL),
counts AS (
  SELECT city_id, m, sum(before) AS opening, count(*) FILTER (WHERE now = 1 AND before = 0 AND m = first) AS joined,
    count(*) FILTER (WHERE now = 1 AND before = 0 AND m > first) AS returned,
    count(*) FILTER (WHERE now = 0 AND before = 1) AS left_fleet, sum(now) AS closing
  FROM both_months JOIN started USING (vehicle_id) GROUP BY ALL
)
""",
) + f"""
SELECT c.city_id, {_MONTH.replace("(m ", "(months.m ")} AS month, CAST(coalesce(opening, 0) AS BIGINT) AS opening, coalesce(joined, 0) AS joined,
  coalesce(returned, 0) AS returned, coalesce(left_fleet, 0) AS left_fleet, CAST(coalesce(closing, 0) AS BIGINT) AS closing
FROM (SELECT DISTINCT city_id FROM act) c CROSS JOIN months
LEFT JOIN counts ON counts.m = months.m AND counts.city_id IS NOT DISTINCT FROM c.city_id
"""


def fleet_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vehicles of each segment stay in the fleet, those still in service included."""
    return fleet.lifetime_curve(churn.monthly_activity(spark, data_dir), LAST_MONTH, LAST_KNOWN)


FLEET_LIFETIME_CURVE_SQL = with_ctes(
    STORE_CTES,
    f"""
lives AS (
  SELECT vehicle_id, any_value(v.segment) AS segment, min({_INDEX}) AS first, max({_INDEX}) AS last
  FROM cost_monthly JOIN vehicle_asset v USING (vehicle_id) WHERE month <= '{LAST_MONTH}' GROUP BY 1
),
durations AS (SELECT segment, least(last, 2022 * 12 + 12) - first AS d, last <= 2022 * 12 + 12 AS gone FROM lives WHERE first <= 2022 * 12 + 12),
steps AS (SELECT segment, unnest(range(0, max(d) + 1)) AS t FROM durations GROUP BY segment),
counted AS (
  SELECT s.segment, t, count(*) FILTER (WHERE d >= t) AS at_risk, count(*) FILTER (WHERE gone AND d = t) AS left_fleet
  FROM steps s JOIN durations x ON x.segment IS NOT DISTINCT FROM s.segment GROUP BY ALL
)
""",
) + """
SELECT segment, CAST(t AS INTEGER) AS months_in_fleet, at_risk, left_fleet,
  product(1 - left_fleet / at_risk) OVER (PARTITION BY segment ORDER BY t) AS survival
FROM counted
"""


def model_repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which makes and models cost more or less in repairs than comparable vehicles of the fleet."""
    p = _profitability(spark, data_dir)
    return fleet.model_repair_index(p.capped, p.inputs.vehicles)


MODEL_REPAIR_INDEX_SQL = with_ctes(
    STORE_CTES,
    CAPPED_CTES,
    f"""
costs AS (SELECT vehicle_id, {_INDEX} AS m, maintenance_capped AS cost FROM capped),
spans AS (SELECT vehicle_id, unnest(range(min(m), max(m) + 1)) AS m FROM costs GROUP BY vehicle_id),
rows AS (
  SELECT s.vehicle_id, v.brand, v.model, v.segment, (s.m - 1) // 12 - v.model_year AS age, coalesce(c.cost, 0) AS cost
  FROM spans s JOIN vehicle_asset v USING (vehicle_id) LEFT JOIN costs c ON c.vehicle_id = s.vehicle_id AND c.m = s.m
),
compared AS (SELECT *, avg(cost) OVER (PARTITION BY segment, age) AS usual FROM rows),
each AS (
  SELECT brand, model, vehicle_id, count(*) AS months, sum(cost) AS a, sum(usual) AS e
  FROM compared WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY ALL
),
models AS (
  SELECT brand, model, count(*) AS vehicles, CAST(sum(months) AS BIGINT) AS vehicle_months, sum(a) AS actual_cost, sum(e) AS expected_cost,
    CASE WHEN sum(e) > 0 THEN sum(a) / sum(e) END AS repair_index
  FROM each GROUP BY ALL
)
""",
) + """
SELECT m.*, CASE WHEN any_value(repair_index) IS NOT NULL AND any_value(vehicles) > 1 THEN
  sqrt(any_value(vehicles) / (any_value(vehicles) - 1) * sum(pow(a - repair_index * e, 2))) / any_value(expected_cost) END AS index_error
FROM models m JOIN each USING (brand, model) GROUP BY ALL
"""
