"""Queries over the fleet store: the seven derived tables and the landed raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.operators import assets
from fleet_spark.operators.ranking import materialize
from fleet_spark.plans.sqltext import STORE_CTES, r_exact, with_ctes
from fleet_spark.sources.tables import read_invoices, read_listings, read_rentals


class FleetInputs:
    """The raw inputs of one data folder and the store tables derived from them (lazy plans)."""

    def __init__(
        self, spark: SparkSession, data_dir: str, cfg: Scenario = DEFAULT, invoices: DataFrame | None = None, once: bool = False
    ):
        """``invoices`` takes the place of the folder's own invoice lines, for example those known at some date.

        ``once`` says that they hold no line twice.
        """
        self.once = once
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self._cache: dict[str, DataFrame] = {} if invoices is None else {"invoices": invoices}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def invoices(self) -> DataFrame:
        return self._get("invoices", lambda: read_invoices(self.spark, self.data_dir))

    @property
    def listings(self) -> DataFrame:
        return self._get("listings", lambda: read_listings(self.spark, self.data_dir))

    @property
    def rentals(self) -> DataFrame:
        return self._get("rentals", lambda: read_rentals(self.spark, self.data_dir))

    @property
    def master(self) -> DataFrame:
        """The vehicle master, written once: vehicles, parking tiers and disposals share its pass over the lines."""
        return self._get("master", lambda: materialize(assets.vehicle_master(self.invoices, self.cfg)))

    @property
    def vehicles(self) -> DataFrame:
        return self.master.select(*assets.VEHICLE_COLUMNS)

    @property
    def tiers(self) -> DataFrame:
        pairs = self.master.select(F.explode("cities").alias("city_id"), "vehicle_id")
        return self._get("tiers", lambda: assets.parking_tiers(pairs, self.cfg))

    @property
    def disposals(self) -> DataFrame:
        return assets.disposed(self.master, self.cfg)

    @property
    def costs(self) -> DataFrame:
        return self._get("costs", lambda: assets.monthly_costs(
            assets.vehicle_month_maintenance(self.invoices, self.once), self.vehicles, self.tiers, self.cfg
        ))

    @property
    def benchmark(self) -> DataFrame:
        return self._get("benchmark", lambda: assets.segment_rent_benchmark(self.listings, self.cfg))

    @property
    def monthly_rent(self) -> DataFrame:
        return self._get("monthly_rent", lambda: assets.global_monthly_rent(self.listings, self.cfg))


def invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice table: each invoice_id once, source values unchanged, plus the month key."""
    return assets.normalize_invoices(read_invoices(spark, data_dir))


INVOICE_TABLE_SQL = """
SELECT DISTINCT invoice_id, CARID, Brand, Model, Segment, Year, FuelType, CityID, InvoiceDate, GrandTotal,
  strftime(InvoiceDate, '%Y-%m') AS month
FROM maintenance_invoices
"""


def vehicle_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master row per vehicle with its earliest known attributes, purchase price and date."""
    return assets.vehicle_asset(read_invoices(spark, data_dir))


VEHICLE_ASSET_SQL = with_ctes(STORE_CTES) + "SELECT * FROM vehicle_asset"


def city_parking_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking tier and monthly parking cost of each workshop city."""
    return assets.city_parking_tier(read_invoices(spark, data_dir))


CITY_PARKING_TIER_SQL = with_ctes(STORE_CTES) + "SELECT * FROM city_parking_tier"


def cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost parts of each vehicle in each month it has invoices."""
    return FleetInputs(spark, data_dir).costs


COST_MONTHLY_SQL = with_ctes(STORE_CTES) + "SELECT * FROM cost_monthly"


def city_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: fleet size, mean invoice line, market rent and demand index."""
    f = FleetInputs(spark, data_dir)
    return assets.city_factor(f.invoices, f.monthly_rent)


CITY_FACTOR_CTES = f"""
cm AS (
  SELECT CityID AS city_id, strftime(InvoiceDate, '%Y-%m') AS month, count(DISTINCT CARID) AS fleet_size,
    sum(CAST(round(GrandTotal * 100.0) AS BIGINT)) AS cents, count(GrandTotal) AS priced
  FROM inv WHERE CityID IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1, 2
),
mean_fleet AS (SELECT avg(fleet_size) AS mf FROM cm),
city_factor AS (
  SELECT city_id, month, fleet_size,
    {r_exact("CAST(cents AS DOUBLE) / nullif(priced, 0) / 100.0", 2)} AS avg_maintenance,
    {r_exact("g.monthly_rent", 2)} AS competitor_avg_rent,
    {r_exact("fleet_size / mean_fleet.mf", 3)} AS demand_index
  FROM cm, mean_fleet, global_monthly_rent g
)
"""
CITY_FACTOR_SQL = with_ctes(STORE_CTES, CITY_FACTOR_CTES) + "SELECT * FROM city_factor"


def city_factor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city over all months: fleet size, mean invoice line and demand index."""
    return assets.city_factor_rollup(FleetInputs(spark, data_dir).invoices)


CITY_FACTOR_ROLLUP_SQL = with_ctes(STORE_CTES) + f"""
SELECT city_id, fleet_size, {r_exact("CAST(cents AS DOUBLE) / nullif(priced, 0) / 100.0", 2)} AS avg_maintenance,
  {r_exact("fleet_size / avg(fleet_size) OVER ()", 3)} AS demand_index
FROM (
  SELECT CityID AS city_id, count(DISTINCT CARID) AS fleet_size, count(GrandTotal) AS priced,
    sum(CAST(round(GrandTotal * 100.0) AS BIGINT)) AS cents
  FROM inv WHERE CityID IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1
)
"""


def disposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles treated as disposed: last invoice before the cutoff, with residual value."""
    return assets.disposed(assets.vehicle_master(read_invoices(spark, data_dir)))


DISPOSAL_CTES = f"""
last_inv AS (SELECT CARID AS vehicle_id, max(InvoiceDate) AS last_date FROM maintenance_invoices GROUP BY 1),
disposal AS (
  SELECT l.vehicle_id, CAST(l.last_date AS DATE) AS disposal_date,
    {r_exact("v.purchase_price * 0.35::DOUBLE", 2)} AS residual_value
  FROM last_inv l JOIN vehicle_asset v ON l.vehicle_id = v.vehicle_id
  WHERE l.last_date < TIMESTAMP '2022-01-01 00:00:00'
)
"""
DISPOSAL_SQL = with_ctes(STORE_CTES, DISPOSAL_CTES) + "SELECT * FROM disposal"


def segment_rent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily and monthly market rent per fleet segment."""
    return FleetInputs(spark, data_dir).benchmark


SEGMENT_RENT_BENCHMARK_SQL = with_ctes(STORE_CTES) + "SELECT * FROM segment_rent_benchmark"


def global_monthly_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """One market-wide monthly rent: median daily rent of all listings x 30."""
    return FleetInputs(spark, data_dir).monthly_rent


GLOBAL_MONTHLY_RENT_SQL = with_ctes(STORE_CTES) + "SELECT * FROM global_monthly_rent"


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listing table with its eight core columns."""
    return assets.listing_table(read_listings(spark, data_dir))


LISTING_TABLE_SQL = """
SELECT listing_id, model_key, mileage, engine_power, fuel, paint_color, car_type, rental_price_per_day
FROM rental_listings
"""


def rental_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rental activity table: each rental once, typed ids, renamed gap column."""
    return assets.rental_activity_table(read_rentals(spark, data_dir))


RENTAL_ACTIVITY_TABLE_SQL = """
SELECT DISTINCT CAST(rental_id AS BIGINT) AS rental_id, CAST(car_id AS BIGINT) AS car_id, checkin_type, state,
  delay_at_checkout_in_minutes, CAST(previous_ended_rental_id AS BIGINT) AS previous_ended_rental_id,
  time_delta_with_previous_rental_in_minutes AS time_delta_with_previous_rental_minutes
FROM rental_activity
"""
