"""Profit explanations, invoice checks and rental buffers on a few rows made for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from fleet_spark.operators import billing, market, profitability
from fleet_spark.plans import billing as billing_plans
from fleet_spark.sources.tables import INVOICE_SCHEMA

PROFIT = (
    "vehicle_id string, month string, segment string, city_id long, depreciation double, insurance double, maintenance double, "
    "parking double, total_cost double, maintenance_capped double, total_cost_capped double, maintenance_cap double, "
    "est_monthly_revenue double, est_monthly_profit double"
)


def month_row(vehicle, month, segment, city, depreciation, maintenance, parking, revenue, cap=500.0):
    fixed, capped = depreciation + 100.0 + parking, min(maintenance, cap)
    profit = None if revenue is None else revenue - fixed - capped
    return vehicle, month, segment, city, depreciation, 100.0, maintenance, parking, fixed + maintenance, capped, fixed + capped, cap, revenue, profit


@pytest.fixture(scope="module")
def profit(spark):
    rows = [
        month_row("1", "2022-01", "B", 1, 200.0, 100.0, 80.0, 800.0),
        month_row("1", "2022-02", "B", 1, 200.0, 2000.0, 80.0, 800.0),
        month_row("2", "2022-01", "C", 1, 300.0, 400.0, 80.0, 600.0),
        month_row("2", "2022-03", "C", 1, 300.0, 400.0, 80.0, 600.0),
        month_row("3", "2022-01", "B", 2, 100.0, 0.0, 180.0, 800.0),
        month_row("4", "2022-01", None, 2, 100.0, 9000.0, 180.0, None),
        month_row("5", "2022-01", "B", None, 200.0, 100.0, 120.0, 800.0),
    ]
    return spark.createDataFrame(rows, PROFIT)


def test_effects_add_up_to_the_gap_of_a_city(profit):
    one, two = (r.asDict() for r in profitability.profit_gap_by_city(profit).orderBy("city_id").collect())
    # fleet of five rows: profits 320, -80, -280, -280, 420; segment B earns 220 on average, C loses 280
    assert one == pytest.approx(dict(
        city_id=1, vehicle_months=4, gap=-80 - 20, mix_effect=-30 - 20, parking_effect=(2 * (340 / 3 - 80)) / 4,
        maintenance_effect=(2 * 200 - 600) / 4, depreciation_effect=(2 * 500 / 3 - 400) / 4,
    ))
    for r in (one, two):
        assert r["gap"] == pytest.approx(sum(v for k, v in r.items() if k.endswith("_effect")))


def test_single_large_repairs_are_told_from_lasting_cost(profit):
    got = {r.vehicle_id: r for r in profitability.vehicle_cost_audit(profit).collect()}
    assert list(got) == ["1", "2"]
    one, two = got.values()
    assert (one.loss, one.capped_loss, one.cause, one.months_over_cap, one.top_month) == (2860 - 1600, 1360 - 1600, "incident", 1, "2022-02")
    assert (two.loss, two.capped_loss, two.cause, two.months_over_cap, two.top_month) == (560, 560, "persistent", 0, "2022-01")


def test_break_even_of_each_assumption(profit):
    got = {r.parameter: r for r in profitability.scenario_sensitivity(profit).where("segment = 'C'").collect()}
    assert len(got) == 4 and {r.base_profit for r in got.values()} == {-280.0}
    assert (got["utilization"].profit_minus20, got["utilization"].profit_plus20) == pytest.approx((-400, -160))
    assert got["utilization"].breakeven_factor == pytest.approx(880 / 600)
    assert got["purchase_price"].profit_plus20 == pytest.approx(-340)
    assert got["purchase_price"].breakeven_factor == pytest.approx(20 / 300)
    assert got["parking"].breakeven_factor == pytest.approx(-2.5)
    free = profit.where("segment = 'B'").withColumn("parking", profit.parking * 0)
    assert profitability.scenario_sensitivity(free).where("parameter = 'parking'").first().breakeven_factor is None


def line(key, car, date, amount, received):
    day = lambda text: None if text is None else dt.datetime.fromisoformat(text)
    return key, car, None, None, None, None, None, None, day(date), amount, day(received).replace(tzinfo=dt.timezone.utc), "f"


def test_original_of_a_group_of_equal_entries(spark):
    rows = [
        line(9, "1", "2022-01-05 10:00:00", 50.0, "2022-02-01"),
        line(7, "1", "2022-01-05 10:00:00", 50.0, "2022-02-03 12:00:00"),
        line(7, "1", "2022-01-05 10:00:00", 50.0, "2022-02-03 12:00:00"),
        line(8, "1", "2022-01-05 10:00:00", 50.0, "2022-02-01"),
        line(1, "1", "2022-01-05 11:00:00", 50.0, "2022-02-01"),
        line(2, "2", "2022-01-05", -3.0, "2022-02-01"),
        line(2, "2", "2022-01-05", -3.0, "2022-02-01"),
        line(3, "3", None, 1.0, "2022-02-01"),
        line(4, "3", None, 1.0, "2022-02-02"),
    ]
    found = billing.double_entries(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()
    assert {(r.invoice_id, r.original_invoice_id, r.days_later) for r in found} == {(9, 8, 0), (7, 8, 2)} and len(found) == 2
    assert billing.double_entries(spark.createDataFrame([], INVOICE_SCHEMA)).count() == 0


def test_cost_still_to_come_follows_the_reporting_triangle(spark):
    rows = [
        line(1, "1", "2023-05-10", 100.0, "2023-05-20"),
        line(2, "1", "2023-05-31", 50.0, "2023-06-01"),
        line(3, "1", "2023-05-01", 30.0, "2023-07-31 23:59:59"),
        line(4, "1", "2023-06-10", 200.0, "2023-06-10"),
        line(5, "1", "2023-06-11", 100.0, "2023-07-02"),
        line(5, "1", "2023-06-11", 100.0, "2023-07-02"),
        line(6, "1", "2023-07-01", 400.0, "2023-06-30"),  # received before its date: no lag
        line(7, "1", "2023-07-02", 999.0, "2023-08-01"),  # not known yet at the close
        line(8, "1", "2023-08-01", 999.0, "2023-07-01"),
        line(9, "1", "2023-07-03", None, "2023-07-05"),
    ]
    got = billing.maintenance_accrual(spark.createDataFrame(rows, INVOICE_SCHEMA), "2023-08-01").collect()
    grown = {"2023-05": 180.0, "2023-06": 300 * 180 / 150, "2023-07": 400 * (450 / 300) * 180 / 150}
    assert {r.month: r.expected_total for r in got} == pytest.approx(grown)
    assert [(r.month, r.age_months, r.reported) for r in got] == [("2023-05", 2, 180.0), ("2023-06", 1, 300.0), ("2023-07", 0, 400.0)]
    assert [r.accrual for r in got] == pytest.approx([0, 60, 320])


def test_month_end_does_not_depend_on_the_session_time_zone(spark, data_root):
    want = billing_plans.maintenance_accrual_job(spark, f"{data_root}/sf0.001").collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        got = billing_plans.maintenance_accrual_job(spark, f"{data_root}/sf0.001").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.month, r.age_months) for r in got] == [(r.month, r.age_months) for r in want]
    assert [r.expected_total for r in got] == pytest.approx([r.expected_total for r in want])


def test_buffers_between_rentals(spark):
    schema = (
        "rental_id long, checkin_type string, delay_at_checkout_in_minutes double, previous_ended_rental_id long, "
        "time_delta_with_previous_rental_minutes double"
    )
    rows = [
        (1, "mobile", 45.0, None, None),
        (2, "connect", 700.0, 1, 30.0),  # the first rental was 45 minutes late
        (3, "connect", None, 2, 600.0),
        (4, "mobile", None, 3, 0.0),  # no delay known of the third
        (5, "mobile", None, 99, 720.0),  # predecessor not in the table
        (6, None, None, 1, 60.0),
    ]
    got = {(r.scope, r.min_gap_minutes): tuple(r)[2:] for r in market.rental_buffer_tradeoff(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 48
    assert got["all", 30] == (6, 1, 2, 0) and got["all", 60] == (6, 2, 2, 1) and got["all", 90] == (6, 3, 2, 1)
    assert got["all", 600] == (6, 3, 2, 1) and got["all", 630] == (6, 4, 2, 2) and got["all", 720] == (6, 4, 2, 2)
    assert got["connect", 30] == (2, 0, 2, 0) and got["connect", 720] == (2, 2, 2, 2)
    none = market.rental_buffer_tradeoff(spark.createDataFrame([], schema)).collect()
    assert len(none) == 48 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in none)
