"""Column expressions shared by the operators: rounding, safe ratios, lookups, month keys."""

from fleet_spark.functions.lookups import (
    insurance_for_segment,
    list_price_for_segment,
    monthly_depreciation,
    purchase_price_for_segment,
    segment_for_car_type,
)
from fleet_spark.functions.months import month_key, month_to_index
from fleet_spark.functions.numerics import round_exact, round_half_even, round_half_up, safe_divide

__all__ = [
    "insurance_for_segment",
    "list_price_for_segment",
    "monthly_depreciation",
    "purchase_price_for_segment",
    "segment_for_car_type",
    "month_key",
    "month_to_index",
    "round_exact",
    "round_half_even",
    "round_half_up",
    "safe_divide",
]
