"""Fleet store tables derived from raw invoices and market exports.

Each function takes raw DataFrames and returns one stored table. Per-vehicle
work is a single ``groupBy`` on the vehicle id (partial aggregation first), and
city-level tables join back only as broadcasts of bounded size: the city set is
fixed, and a segment table has at most one row per segment value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.functions.lookups import (
    insurance_for_segment,
    monthly_depreciation,
    parking_for_tier,
    purchase_price_for_segment,
    segment_for_car_type,
)
from fleet_spark.functions.months import month_key
from fleet_spark.functions.numerics import round_exact, round_half_even

INVOICE_COLUMNS = ("CARID", "Brand", "Model", "Segment", "Year", "FuelType", "CityID", "InvoiceDate", "GrandTotal")


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice lines with each invoice_id once.

    A re-exported line is an identical copy, so a ``distinct`` over the projected columns
    drops exactly the copies; unlike ``dropDuplicates`` it runs as a hash aggregate with
    map-side de-duplication before the shuffle.
    """
    return invoices.distinct()


def normalize_invoices(invoices: DataFrame) -> DataFrame:
    """Typed invoice table: line id, the nine source columns unchanged, and the 'YYYY-MM' month key."""
    lines = distinct_invoices(invoices.select("invoice_id", *INVOICE_COLUMNS))
    return lines.withColumn("month", month_key("InvoiceDate"))


def _cents(amount: Column) -> Column:
    """Money as whole cents in a long, so sums are exact and independent of order."""
    return F.round(amount * F.lit(100.0)).cast("long")


def _earliest(value: str, order: Column) -> Column:
    """Value of the earliest line (by ``order``) on which ``value`` is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


VEHICLE_COLUMNS = ("vehicle_id", "brand", "model", "segment", "fuel_type", "model_year", "city_id", "purchase_price", "purchase_date")


def vehicle_master(invoices: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """``vehicle_asset`` with two more facts from the same pass: the last invoice time and the workshop cities.

    Lines are ordered by invoice date (undated lines last), then invoice id. Repeated lines
    are identical and so cannot change an earliest value; no de-duplication shuffle is needed.
    """
    order = F.struct(F.col("InvoiceDate").isNull(), F.col("InvoiceDate"), F.col("invoice_id"))
    first = invoices.groupBy(F.col("CARID").alias("vehicle_id")).agg(
        _earliest("Brand", order).alias("brand"),
        _earliest("Model", order).alias("model"),
        _earliest("Segment", order).alias("segment"),
        _earliest("FuelType", order).alias("fuel_type"),
        _earliest("Year", order).alias("model_year"),
        _earliest("CityID", order).alias("city_id"),
        F.min("InvoiceDate").alias("_first_date"),
        F.max("InvoiceDate").alias("last_invoice"),
        F.collect_set("CityID").alias("cities"),  # at most one entry per city
    )
    price = purchase_price_for_segment("segment", "model_year", cfg).alias("purchase_price")
    bought = F.date_sub(F.to_date("_first_date"), cfg.purchase_lead_days).alias("purchase_date")
    return first.select("*", price, bought).select(*VEHICLE_COLUMNS, "last_invoice", "cities")


def vehicle_asset(invoices: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """One master row per vehicle: earliest known attributes, purchase price and purchase date."""
    return vehicle_master(invoices, cfg).select(*VEHICLE_COLUMNS)


def city_parking_tier(invoices: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Parking tier of each workshop city from its number of distinct vehicles."""
    pairs = invoices.where(F.col("CityID").isNotNull()).select(F.col("CityID").alias("city_id"), "CARID").distinct()
    return parking_tiers(pairs, cfg)


def parking_tiers(pairs: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Parking tier of each city from one row per city and vehicle that it serves.

    The cuts are the counts at 1-based positions max(n // 4, 1) and max(n // 2, 1) of the
    cities sorted by count, descending. The city set is small and fixed, so the cut
    window runs over one row per city only.
    """
    counts = pairs.groupBy("city_id").agg(F.count(F.lit(1)).alias("vehicles"))
    everything = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("vehicles").desc(), F.col("city_id"))
    ranked = counts.withColumn("_pos", F.row_number().over(ordered)).withColumn("_n", F.count(F.lit(1)).over(everything))
    large_pos = F.greatest(F.floor(F.col("_n") / 4), F.lit(1))
    medium_pos = F.greatest(F.floor(F.col("_n") / 2), F.lit(1))
    cuts = ranked.withColumn(
        "_large_cut", F.max(F.when(F.col("_pos") == large_pos, F.col("vehicles"))).over(everything)
    ).withColumn("_medium_cut", F.max(F.when(F.col("_pos") == medium_pos, F.col("vehicles"))).over(everything))
    tier = (
        F.when(F.col("vehicles") >= F.col("_large_cut"), F.lit("large"))
        .when(F.col("vehicles") >= F.col("_medium_cut"), F.lit("medium"))
        .otherwise(F.lit("small"))
    )
    return cuts.select("city_id", "vehicles", tier.alias("tier")).withColumn(
        "parking", parking_for_tier("tier", cfg).cast("double")
    )


def lines_by_vehicle(invoices: DataFrame) -> DataFrame:
    """Each invoice line once, the lines of a vehicle together as far as a partition holds them.

    Grouping such lines by vehicle sends about one row per vehicle through the shuffle. A vehicle with very many
    lines spreads over several partitions.
    """
    columns = invoices.select("invoice_id", *INVOICE_COLUMNS, "received_at")
    return distinct_invoices(columns.repartitionByRange("CARID", "invoice_id"))


def vehicle_month_maintenance(invoices: DataFrame, once: bool = False) -> DataFrame:
    """Sum of distinct invoice lines per vehicle and dated month, nulls as zero, to the cent.

    ``once`` says that ``invoices`` holds no line twice.
    """
    lines = invoices if once else distinct_invoices(invoices.select("invoice_id", "CARID", "InvoiceDate", "GrandTotal"))
    dated = lines.where(F.col("InvoiceDate").isNotNull())
    monthly = dated.groupBy(F.col("CARID").alias("vehicle_id"), month_key("InvoiceDate").alias("month")).agg(
        F.sum(F.coalesce(_cents(F.col("GrandTotal")), F.lit(0))).alias("_cents")
    )
    return monthly.select("vehicle_id", "month", round_exact(F.col("_cents") / F.lit(100.0), 2).alias("maintenance"))


def cost_monthly(
    invoices: DataFrame, vehicles: DataFrame, tiers: DataFrame, cfg: Scenario = DEFAULT
) -> DataFrame:
    """Monthly cost parts of each vehicle in each month it has invoices.

    Maintenance is aggregated to one row per vehicle-month before the join with the
    vehicle master; parking comes from the tier of the vehicle's home city (a
    broadcast of one row per city), or the default tier without a home city.
    """
    return monthly_costs(vehicle_month_maintenance(invoices), vehicles, tiers, cfg)


def add_maintenance(months: DataFrame, more: DataFrame) -> DataFrame:
    """Vehicle-month maintenance of both tables together, to the cent."""
    keys = ["vehicle_id", "month"]
    both = months.select(*keys, "maintenance").unionByName(more)
    cents = both.groupBy(*keys).agg(F.sum(_cents(F.col("maintenance"))).alias("_cents"))
    return cents.select(*keys, round_exact(F.col("_cents") / F.lit(100.0), 2).alias("maintenance"))


def monthly_costs(monthly: DataFrame, vehicles: DataFrame, tiers: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """The cost parts of each row of vehicle-month maintenance."""
    parking = tiers.select("city_id", F.col("parking").alias("_tier_parking"))
    v = vehicles.select("vehicle_id", "segment", "city_id", "purchase_price")
    joined = monthly.join(v, "vehicle_id", "inner").join(F.broadcast(parking), "city_id", "left")
    default_parking = F.lit(cfg.parking_by_tier["medium"])
    return joined.select(
        "vehicle_id",
        "month",
        round_half_even(monthly_depreciation("purchase_price", cfg), 2).alias("depreciation"),
        insurance_for_segment("segment", cfg).alias("insurance"),
        "maintenance",
        F.coalesce(F.col("_tier_parking"), default_parking).alias("parking"),
    )


def city_factor_rollup(invoices: DataFrame) -> DataFrame:
    """Per city over all its dated lines: distinct vehicles, mean invoice line, and fleet size against the mean city."""
    lines = distinct_invoices(invoices.select("invoice_id", "CARID", "CityID", "InvoiceDate", "GrandTotal"))
    per = lines.where("CityID is not null and InvoiceDate is not null").groupBy(F.col("CityID").alias("city_id")).agg(
        F.count_distinct("CARID").alias("fleet_size"),
        F.sum(_cents(F.col("GrandTotal"))).alias("_cents"),
        F.count("GrandTotal").alias("_priced"),
    )
    out = per.crossJoin(F.broadcast(per.agg(F.avg("fleet_size").alias("_mean_fleet"))))
    mean_line = F.try_divide(F.col("_cents").cast("double"), F.col("_priced")) / F.lit(100.0)
    return out.select(
        "city_id",
        "fleet_size",
        round_exact(mean_line, 2).alias("avg_maintenance"),
        round_exact(F.col("fleet_size") / F.col("_mean_fleet"), 3).alias("demand_index"),
    )


def city_factor(invoices: DataFrame, monthly_rent: DataFrame) -> DataFrame:
    """Per city and month: distinct vehicles, mean invoice line, market rent and demand index.

    ``monthly_rent`` is the one-row market rent table (``global_monthly_rent``); it and
    the mean fleet size over all city-months join as one-row broadcasts.
    """
    lines = distinct_invoices(invoices.select("invoice_id", "CARID", "CityID", "InvoiceDate", "GrandTotal"))
    lines = lines.where(F.col("CityID").isNotNull() & F.col("InvoiceDate").isNotNull())
    per = lines.groupBy(F.col("CityID").alias("city_id"), month_key("InvoiceDate").alias("month")).agg(
        F.count_distinct("CARID").alias("fleet_size"),
        F.sum(_cents(F.col("GrandTotal"))).alias("_cents"),
        F.count("GrandTotal").alias("_priced"),
    )
    mean_fleet = per.agg(F.avg("fleet_size").alias("_mean_fleet"))
    rent = monthly_rent.select(F.col("monthly_rent").alias("_rent"))
    out = per.crossJoin(F.broadcast(mean_fleet)).crossJoin(F.broadcast(rent))
    return out.select(
        "city_id",
        "month",
        "fleet_size",
        round_exact(F.try_divide(F.col("_cents").cast("double"), F.col("_priced")) / F.lit(100.0), 2).alias(
            "avg_maintenance"
        ),
        round_exact(F.col("_rent"), 2).alias("competitor_avg_rent"),
        round_exact(F.col("fleet_size") / F.col("_mean_fleet"), 3).alias("demand_index"),
    )


def disposal(invoices: DataFrame, vehicles: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Vehicles whose latest dated invoice precedes the cutoff, with that date and residual value."""
    last = invoices.groupBy(F.col("CARID").alias("vehicle_id")).agg(F.max("InvoiceDate").alias("last_invoice"))
    return disposed(last.join(vehicles.select("vehicle_id", "purchase_price"), "vehicle_id", "inner"), cfg)


def disposed(vehicles: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """The disposal rows of vehicles whose ``last_invoice`` precedes the cutoff."""
    cutoff = F.lit(cfg.disposal_cutoff).cast("timestamp_ntz")
    return vehicles.where(F.col("last_invoice") < cutoff).select(
        "vehicle_id",
        F.to_date("last_invoice").alias("disposal_date"),
        round_exact(F.col("purchase_price") * F.lit(cfg.residual_rate), 2).alias("residual_value"),
    )


def segment_rent_benchmark(listings: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """Median daily and monthly market rent per fleet segment over all listings.

    ``median`` keeps one entry per distinct rent in its buffer; rents are whole
    dollars, so the buffer is bounded by the price range, not by the listing count.
    """
    seg = listings.select(segment_for_car_type("car_type").alias("segment"), "rental_price_per_day")
    agg = seg.groupBy("segment").agg(
        F.median("rental_price_per_day").alias("_median"), F.count("rental_price_per_day").alias("sample_size")
    )
    return agg.select(
        "segment",
        round_exact("_median", 2).alias("median_daily_rent"),
        round_exact(F.col("_median") * F.lit(float(cfg.days_per_month)), 2).alias("median_monthly_rent"),
        "sample_size",
    )


def global_monthly_rent(listings: DataFrame, cfg: Scenario = DEFAULT) -> DataFrame:
    """One row: number of priced listings and median daily rent x 30 (unrounded)."""
    return listings.agg(
        F.count("rental_price_per_day").alias("listings"),
        (F.median("rental_price_per_day") * F.lit(float(cfg.days_per_month))).alias("monthly_rent"),
    )


LISTING_CORE_COLUMNS = (
    "listing_id",
    "model_key",
    "mileage",
    "engine_power",
    "fuel",
    "paint_color",
    "car_type",
    "rental_price_per_day",
)


def listing_table(listings: DataFrame) -> DataFrame:
    """Stored listing table: the eight core columns, every listing (re-posts included)."""
    return listings.select(*LISTING_CORE_COLUMNS)


def rental_activity_table(rentals: DataFrame) -> DataFrame:
    """Stored rental table: each rental_id once, typed ids, the gap column renamed."""
    return distinct_rentals(rentals).select(
        F.col("rental_id").cast("long"),
        F.col("car_id").cast("long"),
        "checkin_type",
        "state",
        "delay_at_checkout_in_minutes",
        F.col("previous_ended_rental_id").cast("long"),
        F.col("time_delta_with_previous_rental_in_minutes").alias("time_delta_with_previous_rental_minutes"),
    )


def distinct_rentals(rentals: DataFrame) -> DataFrame:
    """Each rental_id once; repeated rows are identical copies."""
    return rentals.distinct()
