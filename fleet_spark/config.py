"""Scenario parameters of the fleet analyses.

The fleet's raw data holds only maintenance invoices, so purchase prices,
depreciation, insurance, parking and utilisation come from an explicit
scenario. The defaults below are the scenario the analyses are calibrated on.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# List price in USD by fleet segment (size class); other segments use the default.
SEGMENT_LIST_PRICE = {"A": 16000.0, "B": 20000.0, "C": 25000.0, "D": 32000.0, "E": 45000.0, "F": 60000.0}
DEFAULT_LIST_PRICE = 25000.0

# Monthly insurance in USD by fleet segment; other segments use the default.
SEGMENT_INSURANCE = {"A": 100.0, "B": 120.0, "C": 150.0, "D": 180.0, "E": 220.0, "F": 280.0}
DEFAULT_INSURANCE = 150.0

# Monthly parking in USD by city parking tier.
PARKING_BY_TIER = {"large": 180.0, "medium": 120.0, "small": 80.0}
DEFAULT_PARKING_TIER = "medium"

# Market body types bridged to fleet segments; any other body type maps to C.
CAR_TYPE_SEGMENT = {
    "subcompact": "B",
    "hatchback": "B",
    "sedan": "C",
    "coupe": "C",
    "estate": "D",
    "suv": "D",
    "van": "D",
    "convertible": "E",
}
DEFAULT_CAR_TYPE_SEGMENT = "C"

# The seven equipment flags of a market listing.
EQUIPMENT_FLAGS = (
    "private_parking_available",
    "has_gps",
    "has_air_conditioning",
    "automatic_car",
    "has_getaround_connect",
    "has_speed_regulator",
    "winter_tires",
)

# Churn model feature sets.
RFM_ONLY_FEATURES = (
    "recency_months",
    "frequency",
    "log_monetary",
    "avg_maintenance",
    "max_maintenance",
    "vehicle_age",
    "purchase_price",
    "city_fleet_size",
)
TREND_FEATURES = (
    "tenure_months",
    "active_density",
    "std_maintenance",
    "active_months_last3m",
    "active_months_last6m",
    "maint_last3m",
    "maint_last6m",
    "maint_trend_ratio",
    "active_trend_ratio",
)
RFM_PLUS_TREND_FEATURES = RFM_ONLY_FEATURES + TREND_FEATURES
CHURN_CATEGORICALS = ("segment", "fuel_type")
FEATURE_SETS = {"RFM_only": RFM_ONLY_FEATURES, "RFM_plus_trend": RFM_PLUS_TREND_FEATURES}

# Rent model features: scaled numerics and one-hot categoricals.
RENT_NUMERIC_FEATURES = ("engine_power", "log_mileage") + EQUIPMENT_FLAGS
RENT_CATEGORICALS = ("car_type", "fuel")


@dataclass(frozen=True)
class Scenario:
    """All tunable parameters of the fleet analyses in one place."""

    depreciation_months: int = 60
    residual_rate: float = 0.35
    model_year_base: int = 2018
    model_year_step: float = 0.02
    model_year_floor: float = 0.85
    purchase_lead_days: int = 30
    days_per_month: int = 30
    disposal_cutoff: str = "2022-01-01 00:00:00"
    utilization: float = 0.65
    maintenance_cap_quantile: float = 0.99
    observe_start: str = "2021-01"
    observe_end: str = "2022-06"
    outcome_start: str = "2022-07"
    outcome_end: str = "2023-02"
    rfm_bins: int = 4
    n_clusters: int = 4
    kmeans_starts: int = 10
    seed: int = 42
    max_fit_vehicles: int | None = None  # None: models learn from all training vehicles; else from about so many
    test_share: float = 0.2
    threshold: float = 0.5
    ridge_alpha: float = 1.0
    logistic_c: float = 1.0
    silhouette_sample: int = 5000
    permutation_repeats: int = 5
    forest_trees: int = 300
    forest_min_leaf: int = 20
    boosting_rounds: int = 100
    boosting_depth: int = 3
    boosting_rate: float = 0.1
    price_min: float = 0.0
    price_max: float = 500.0
    segment_list_price: dict = field(default_factory=lambda: dict(SEGMENT_LIST_PRICE))
    segment_insurance: dict = field(default_factory=lambda: dict(SEGMENT_INSURANCE))
    parking_by_tier: dict = field(default_factory=lambda: dict(PARKING_BY_TIER))

    def as_of(self, anchor: str) -> "Scenario":
        """The same windows with ``anchor`` ('YYYY-MM') as the last observation month."""
        places = [12 * int(m[:4]) + int(m[5:]) - 1 for m in (anchor, self.observe_end)]
        moved = {}
        for name in ("observe_start", "observe_end", "outcome_start", "outcome_end"):
            month = getattr(self, name)
            at = 12 * int(month[:4]) + int(month[5:]) - 1 + places[0] - places[1]
            moved[name] = f"{at // 12:04d}-{at % 12 + 1:02d}"
        return replace(self, **moved)


DEFAULT = Scenario()
