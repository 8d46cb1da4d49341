"""Scenario lookups as column expressions (map literals, no Python UDF)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_spark import config
from fleet_spark.config import DEFAULT, Scenario
from fleet_spark.functions.numerics import _col, round_exact


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def list_price_for_segment(segment, cfg: Scenario = DEFAULT) -> Column:
    """List price of a segment, looked up upper-cased but not trimmed; default for anything else."""
    price = F.try_element_at(_map_literal(cfg.segment_list_price), F.upper(_col(segment)))
    return F.coalesce(price, F.lit(config.DEFAULT_LIST_PRICE))


def purchase_price_for_segment(segment, model_year, cfg: Scenario = DEFAULT) -> Column:
    """list price x max(1 + step * (year - base), floor), to 2 decimals; null without a model year."""
    year_adj = F.lit(1.0) + (_col(model_year) - F.lit(cfg.model_year_base)) * F.lit(cfg.model_year_step)
    factor = F.greatest(year_adj, F.lit(cfg.model_year_floor))
    price = list_price_for_segment(segment, cfg) * factor
    return F.when(_col(model_year).isNotNull(), round_exact(price, 2))


def monthly_depreciation(price, cfg: Scenario = DEFAULT) -> Column:
    """Straight-line depreciation per month: price * (1 - residual) / months."""
    return _col(price) * F.lit(1 - cfg.residual_rate) / F.lit(float(cfg.depreciation_months))


def insurance_for_segment(segment, cfg: Scenario = DEFAULT) -> Column:
    """Monthly insurance of a segment, upper-cased but not trimmed; default for anything else."""
    value = F.try_element_at(_map_literal(cfg.segment_insurance), F.upper(_col(segment)))
    return F.coalesce(value, F.lit(config.DEFAULT_INSURANCE))


def segment_for_car_type(car_type) -> Column:
    """Fleet segment of a market body type, matched exactly; anything else (null too) is C."""
    seg = F.try_element_at(_map_literal(config.CAR_TYPE_SEGMENT), _col(car_type))
    return F.coalesce(seg, F.lit(config.DEFAULT_CAR_TYPE_SEGMENT))


def parking_for_tier(tier, cfg: Scenario = DEFAULT) -> Column:
    return F.try_element_at(_map_literal(cfg.parking_by_tier), _col(tier))
