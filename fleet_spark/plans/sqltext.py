"""Text helpers for the DuckDB statements that state what the queries return.

They spell the same arithmetic as ``fleet_spark.functions.numerics`` so both
engines round identically.
"""

from __future__ import annotations

from fleet_spark import config


def r_even(expr: str, digits: int) -> str:
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def r_exact(expr: str, digits: int) -> str:
    return f"(printf('%.{digits}f', ({expr})::DOUBLE)::DOUBLE + 0.0)"


def r_half_up(expr: str, digits: int) -> str:
    return f"(round(CAST(CAST(({expr})::DOUBLE AS VARCHAR) AS DECIMAL(38, 12)), {digits})::DOUBLE + 0.0)"


def case_map(expr: str, mapping: dict, default) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {_lit(v)}" for k, v in mapping.items())
    return f"(CASE {expr} {whens} ELSE {_lit(default)} END)"


def _lit(v) -> str:
    if isinstance(v, str):
        return f"'{v}'"
    return f"{float(v)!r}::DOUBLE"


LIST_PRICE = case_map("upper(segment)", config.SEGMENT_LIST_PRICE, config.DEFAULT_LIST_PRICE)
INSURANCE = case_map("upper(v.segment)", config.SEGMENT_INSURANCE, config.DEFAULT_INSURANCE)
CAR_TYPE_SEGMENT = case_map("car_type", config.CAR_TYPE_SEGMENT, config.DEFAULT_CAR_TYPE_SEGMENT)

# Shared CTEs over the raw tables, in dependency order.
STORE_CTES = f"""
inv AS (
  SELECT DISTINCT invoice_id, CARID, Brand, Model, Segment, Year, FuelType, CityID, InvoiceDate, GrandTotal
  FROM maintenance_invoices
),
va_first AS (
  SELECT CARID AS vehicle_id,
    arg_min(Brand, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE Brand IS NOT NULL) AS brand,
    arg_min(Model, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE Model IS NOT NULL) AS model,
    arg_min(Segment, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE Segment IS NOT NULL) AS segment,
    arg_min(FuelType, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE FuelType IS NOT NULL) AS fuel_type,
    arg_min(Year, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE Year IS NOT NULL) AS model_year,
    arg_min(CityID, {{'d': coalesce(epoch_us(InvoiceDate), 9223372036854775807), 'i': invoice_id}}) FILTER (WHERE CityID IS NOT NULL) AS city_id,
    min(InvoiceDate) AS first_date
  FROM maintenance_invoices GROUP BY CARID
),
vehicle_asset AS (
  SELECT vehicle_id, brand, model, segment, fuel_type, model_year, city_id,
    CASE WHEN model_year IS NOT NULL THEN
      {r_exact(f"{LIST_PRICE} * greatest(1.0::DOUBLE + (model_year - 2018) * 0.02::DOUBLE, 0.85::DOUBLE)", 2)}
    END AS purchase_price,
    CAST(CAST(first_date AS DATE) - INTERVAL 30 DAY AS DATE) AS purchase_date
  FROM va_first
),
city_counts AS (
  SELECT CityID AS city_id, count(DISTINCT CARID) AS vehicles
  FROM maintenance_invoices WHERE CityID IS NOT NULL GROUP BY CityID
),
city_ranked AS (
  SELECT *, row_number() OVER (ORDER BY vehicles DESC, city_id) AS pos, count(*) OVER () AS n FROM city_counts
),
city_cuts AS (
  SELECT max(CASE WHEN pos = greatest(n // 4, 1) THEN vehicles END) AS large_cut,
         max(CASE WHEN pos = greatest(n // 2, 1) THEN vehicles END) AS medium_cut
  FROM city_ranked
),
city_parking_tier AS (
  SELECT city_id, vehicles,
    CASE WHEN vehicles >= large_cut THEN 'large' WHEN vehicles >= medium_cut THEN 'medium' ELSE 'small' END AS tier,
    CASE WHEN vehicles >= large_cut THEN 180.0::DOUBLE WHEN vehicles >= medium_cut THEN 120.0::DOUBLE ELSE 80.0::DOUBLE END AS parking
  FROM city_counts, city_cuts
),
vm AS (
  SELECT CARID AS vehicle_id, strftime(InvoiceDate, '%Y-%m') AS month,
    {r_exact("sum(coalesce(CAST(round(GrandTotal * 100.0) AS BIGINT), 0)) / 100.0", 2)} AS maintenance
  FROM inv WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
),
cost_monthly AS (
  SELECT m.vehicle_id, m.month,
    {r_even("v.purchase_price * 0.65::DOUBLE / 60.0::DOUBLE", 2)} AS depreciation,
    {INSURANCE} AS insurance,
    m.maintenance,
    coalesce(t.parking, 120.0::DOUBLE) AS parking
  FROM vm m JOIN vehicle_asset v ON m.vehicle_id = v.vehicle_id
  LEFT JOIN city_parking_tier t ON v.city_id = t.city_id
),
monthly_tco AS (
  SELECT c.vehicle_id, c.month, v.segment, v.city_id, v.brand, v.model,
    c.depreciation, c.insurance, c.maintenance, c.parking,
    c.depreciation + c.insurance + c.maintenance + c.parking AS total_cost
  FROM cost_monthly c JOIN vehicle_asset v ON c.vehicle_id = v.vehicle_id
),
segment_rent_benchmark AS (
  SELECT {CAR_TYPE_SEGMENT} AS segment,
    {r_exact("median(rental_price_per_day)", 2)} AS median_daily_rent,
    {r_exact("median(rental_price_per_day) * 30.0::DOUBLE", 2)} AS median_monthly_rent,
    count(rental_price_per_day) AS sample_size
  FROM rental_listings GROUP BY 1
),
global_monthly_rent AS (
  SELECT count(rental_price_per_day) AS listings, median(rental_price_per_day) * 30.0::DOUBLE AS monthly_rent
  FROM rental_listings
)
"""

CAPPED_CTES = """
cap AS (SELECT quantile_cont(maintenance, 0.99::DOUBLE) AS maintenance_cap FROM monthly_tco),
maintenance_cap AS (
  SELECT t.*,
    CASE WHEN t.maintenance > cap.maintenance_cap THEN cap.maintenance_cap ELSE t.maintenance END AS maintenance_capped,
    cap.maintenance_cap
  FROM monthly_tco t, cap
),
capped AS (
  SELECT *, depreciation + insurance + maintenance_capped + parking AS total_cost_capped FROM maintenance_cap
),
profit_estimate AS (
  SELECT c.*, b.median_monthly_rent * 0.65::DOUBLE AS est_monthly_revenue,
    b.median_monthly_rent * 0.65::DOUBLE - c.total_cost_capped AS est_monthly_profit
  FROM capped c LEFT JOIN segment_rent_benchmark b ON c.segment = b.segment
)
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


def units(expr: str) -> str:
    """Money in exact integer units of 1/10,000 USD."""
    return f"CAST(round(({expr}) * 10000.0) AS BIGINT)"


def money_mean(expr: str, where: str = "TRUE") -> str:
    return f"(sum({units(expr)}) FILTER (WHERE ({expr}) IS NOT NULL AND {where}) / 10000.0 / count({expr}) FILTER (WHERE {where}))"


def capped_mean(kind: str) -> str:
    """Order-independent means of capped maintenance, capped cost and profit (see the operators)."""
    capped = "(maintenance > maintenance_cap)"
    maint = f"CASE WHEN NOT {capped} THEN {units('maintenance')} ELSE 0 END"
    fixed = f"({units('depreciation')} + {units('insurance')} + {units('parking')})"
    present, expr, sign = {
        "maintenance": ("maintenance_capped IS NOT NULL", maint, "+"),
        "total": ("total_cost_capped IS NOT NULL", f"{fixed} + {maint}", "+"),
        "profit": ("est_monthly_profit IS NOT NULL", f"{units('est_monthly_revenue')} - {fixed} - {maint}", "-"),
    }[kind]
    return (
        f"((sum({expr}) FILTER (WHERE {present}) / 10000.0 {sign} count(*) FILTER (WHERE {present} AND {capped})"
        f" * max(maintenance_cap)) / count(*) FILTER (WHERE {present}))"
    )
