"""Rental market queries over the rental checkout export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_spark.operators import assets, market
from fleet_spark.plans.sqltext import r_even
from fleet_spark.plans.store import RENTAL_ACTIVITY_TABLE_SQL
from fleet_spark.sources.tables import read_rentals


def rental_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays per checkin type and the share of chained rentals hit by a late return."""
    return market.rental_delay_profile(assets.rental_activity_table(read_rentals(spark, data_dir)))


RENTAL_DELAY_PROFILE_SQL = f"""
WITH ra AS ({RENTAL_ACTIVITY_TABLE_SQL.strip()}),
delays AS (
  SELECT checkin_type, count(*) AS ended_rentals,
    {r_even("avg(CASE WHEN delay_at_checkout_in_minutes > 0 THEN 1.0 ELSE 0.0 END)", 3)} AS late_share,
    {r_even("avg(delay_at_checkout_in_minutes)", 2)} AS avg_delay,
    median(delay_at_checkout_in_minutes) AS median_delay
  FROM ra WHERE state = 'ended' AND delay_at_checkout_in_minutes IS NOT NULL GROUP BY checkin_type
),
hits AS (
  SELECT r.checkin_type, count(*) AS chained_rentals,
    count(*) FILTER (WHERE p.delay_at_checkout_in_minutes > r.time_delta_with_previous_rental_minutes) AS hit
  FROM ra r JOIN ra p ON r.previous_ended_rental_id = p.rental_id
  WHERE r.time_delta_with_previous_rental_minutes IS NOT NULL AND p.delay_at_checkout_in_minutes IS NOT NULL
  GROUP BY r.checkin_type
)
SELECT coalesce(d.checkin_type, h.checkin_type) AS checkin_type, coalesce(d.ended_rentals, 0) AS ended_rentals,
  d.late_share, d.avg_delay, d.median_delay, coalesce(h.chained_rentals, 0) AS chained_rentals,
  {r_even("h.hit / nullif(h.chained_rentals, 0)", 3)} AS impacted_share
FROM delays d FULL JOIN hits h ON d.checkin_type = h.checkin_type
ORDER BY checkin_type
"""


def rental_buffer_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals ruled out against late-return conflicts avoided, for minimum gaps of 30 to 720 minutes."""
    return market.rental_buffer_tradeoff(assets.rental_activity_table(read_rentals(spark, data_dir)))


RENTAL_BUFFER_TRADEOFF_SQL = f"""
WITH ra AS ({RENTAL_ACTIVITY_TABLE_SQL.strip()}),
known AS (
  SELECT r.checkin_type, r.time_delta_with_previous_rental_minutes AS gap,
    coalesce(p.delay_at_checkout_in_minutes > r.time_delta_with_previous_rental_minutes, false) AS conflict
  FROM ra r LEFT JOIN ra p ON r.previous_ended_rental_id = p.rental_id
),
scoped AS (SELECT 'all' AS scope, * FROM known UNION ALL SELECT 'connect', * FROM known WHERE checkin_type = 'connect'),
grid AS (
  SELECT scope, CAST(m AS INTEGER) AS min_gap_minutes
  FROM (VALUES ('all'), ('connect')) s(scope), (SELECT unnest(range(30, 721, 30)) AS m)
)
SELECT g.scope, g.min_gap_minutes, count(k.scope) AS rentals, count(*) FILTER (WHERE k.gap < min_gap_minutes) AS blocked_rentals,
  count(*) FILTER (WHERE k.conflict) AS conflicts, count(*) FILTER (WHERE k.conflict AND k.gap < min_gap_minutes) AS avoided_conflicts
FROM grid g LEFT JOIN scoped k ON g.scope = k.scope GROUP BY g.scope, g.min_gap_minutes ORDER BY g.scope, g.min_gap_minutes
"""
