"""Pricing queries: cleaned listings, rent factors, the rent split, the baseline and the ridge model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.config import DEFAULT, EQUIPMENT_FLAGS, RENT_CATEGORICALS, RENT_NUMERIC_FEATURES, Scenario
from fleet_spark.operators import evaluation, modeling, pricing
from fleet_spark.operators.ranking import exact_quantiles, materialize
from fleet_spark.plans.sqltext import r_even, r_exact
from fleet_spark.session import scratch_path
from fleet_spark.sources.store import read_table
from fleet_spark.sources.tables import LISTINGS, path_exists, read_listings, table_path


def choose_listing_source(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The raw listing export when it exists (with equipment flags), else the stored listing table.

    The store is ``store_dir``, or the folder ``store`` beside the raw inputs.
    """
    if path_exists(spark, table_path(data_dir, LISTINGS)):
        return read_listings(spark, data_dir)
    return read_table(spark, store_dir or f"{data_dir.rstrip('/')}/store", "getaround_pricing")


class Pricing:
    """Cleaned listings of one source, materialised once, and the models fitted on them."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: Scenario = DEFAULT, store_dir: str | None = None):
        self.spark = spark
        self.cfg = cfg
        self.listings = choose_listing_source(spark, data_dir, store_dir)
        self._clean = None
        self._split = None
        self._fit = None

    @property
    def clean(self) -> DataFrame:
        if self._clean is None:
            self._clean = materialize(pricing.clean_pricing(self.listings, self.cfg))
        return self._clean

    def correlation(self) -> DataFrame:
        return pricing.spearman_matrix(self.clean)

    def by(self, column: str) -> DataFrame:
        return pricing.categorical_summary(self.clean, column)

    def lift(self) -> DataFrame:
        return pricing.config_factor_lift(self.clean)

    def drivers(self) -> DataFrame:
        return pricing.top_price_drivers(self.correlation(), self.by("car_type"), self.lift())

    @property
    def split(self) -> DataFrame:
        if self._split is None:
            s = modeling.seeded_split(self.clean, "listing_id", self.cfg.test_share, self.cfg.seed)
            self._split = materialize(s)
        return self._split

    def baseline(self) -> DataFrame:
        """Test listings with the training median rent of their body type, else the overall one."""
        train = self.split.where(~F.col("is_test"))
        test = self.split.where(F.col("is_test"))
        by_type = train.where(F.col("car_type").isNotNull()).groupBy("car_type").agg(
            F.median("rental_price_per_day").alias("_type_median")
        )
        overall = train.agg(F.median("rental_price_per_day").alias("_overall"))
        out = test.join(F.broadcast(by_type), "car_type", "left").crossJoin(F.broadcast(overall))
        pred = F.coalesce("_type_median", "_overall")
        return out.select(
            "listing_id",
            "car_type",
            F.col("rental_price_per_day").alias("y_true"),
            pred.alias("y_pred_baseline"),
            (F.col("rental_price_per_day") - pred).alias("error_baseline"),
        )

    @property
    def ridge(self):
        """(feature spec, fitted ridge model) on training listings only."""
        if self._fit is None:
            train = self.split.where(~F.col("is_test"))
            numerics = [c for c in RENT_NUMERIC_FEATURES if c in train.columns]
            spec = modeling.fit_feature_spec(train, numerics, RENT_CATEGORICALS)
            feats = spec.transform(train, ["listing_id", "rental_price_per_day"])
            model = modeling.fit_ridge(feats, "rental_price_per_day", self.cfg.ridge_alpha)
            self._fit = (spec, model)
        return self._fit

    def ridge_predictions(self) -> DataFrame:
        spec, model = self.ridge
        test = self.split.where(F.col("is_test"))
        feats = spec.transform(test, ["listing_id", "rental_price_per_day"])
        return model.transform(feats).select(
            "listing_id", F.col("rental_price_per_day").alias("y_true"), F.col("prediction").alias("y_pred_model")
        )

    def importance(self) -> DataFrame:
        spec, model = self.ridge
        coefs = [float(c) for c in model.coefficients.toArray()]
        rows = [(name, c, abs(c)) for name, c in zip(spec.names, coefs)]
        df = self.spark.createDataFrame(rows, "feature string, coef double, abs_coef double")
        return df.orderBy(F.col("abs_coef").desc(), "feature")

    def predictions(self) -> DataFrame:
        flags = [f for f in EQUIPMENT_FLAGS if f in self.clean.columns]
        test = self.split.where(F.col("is_test")).select(
            "listing_id", "engine_power", "log_mileage", "car_type", "fuel", *flags
        )
        base = self.baseline().select("listing_id", "y_true", "y_pred_baseline", "error_baseline")
        ridge = self.ridge_predictions().select("listing_id", "y_pred_model")
        out = test.join(base, "listing_id").join(ridge, "listing_id")
        return out.select(
            "listing_id",
            "engine_power",
            "log_mileage",
            "car_type",
            "fuel",
            *flags,
            "y_true",
            "y_pred_baseline",
            "y_pred_model",
            "error_baseline",
            (F.col("y_true") - F.col("y_pred_model")).alias("error_model"),
        )

    def metrics(self) -> DataFrame:
        pred = materialize(self.predictions())
        base = evaluation.regression_metrics(pred, "y_true", "y_pred_baseline", "Baseline")
        ridge = evaluation.regression_metrics(pred, "y_true", "y_pred_model", "Ridge")
        return base.unionByName(ridge)


def price_guidance(clean: DataFrame, cfg: Scenario = DEFAULT) -> tuple[DataFrame, dict]:
    """Every cleaned listing with an expected rent that its own rent had no part in, and figures for monitoring.

    Re-posted listings share a fold, so they cannot predict each other. The reference range spans the middle
    80% of all residuals around the expected rent.
    """
    folded = clean.withColumn("fold", modeling.content_folds(clean, "listing_id", seed=cfg.seed))
    numerics = [c for c in RENT_NUMERIC_FEATURES if c in clean.columns]
    fitted = modeling.cross_fitted_ridge(folded, "rental_price_per_day", "fold", numerics, RENT_CATEGORICALS, cfg.ridge_alpha)
    rent = F.col("rental_price_per_day")
    fitted = materialize(fitted.select("listing_id", "fold", rent, F.col("prediction").alias("predicted_rent"), (rent - F.col("prediction")).alias("residual")))
    low, high = exact_quantiles(fitted, "residual", [0.1, 0.9])
    errors = fitted.agg(F.avg(F.abs(F.col("residual") / rent)) * 100, F.avg(F.abs("residual"))).first()
    report = {"MAPE_pct": errors[0], "MAE": errors[1], "residual_q10": low, "residual_q90": high}
    low, high = F.lit(low).cast("double"), F.lit(high).cast("double")
    position = F.when(F.col("residual") < low, "below").when(F.col("residual") > high, "above").otherwise("within")
    guidance = fitted.select(
        "listing_id", "fold", "rental_price_per_day", "predicted_rent",
        (F.col("predicted_rent") + low).alias("range_low"), (F.col("predicted_rent") + high).alias("range_high"), position.alias("position"),
    )
    return guidance, report


def pricing_gain(metrics: DataFrame) -> DataFrame:
    """Baseline MAPE - ridge MAPE, in points and relative to the baseline."""
    agg = metrics.agg(
        F.max(F.when(F.col("model") == "Baseline", F.col("MAPE_pct"))).alias("baseline_mape"),
        F.max(F.when(F.col("model") == "Ridge", F.col("MAPE_pct"))).alias("ridge_mape"),
    )
    gain = F.col("baseline_mape") - F.col("ridge_mape")
    return agg.select(
        "baseline_mape",
        "ridge_mape",
        gain.alias("mape_gain_points"),
        F.when(F.col("baseline_mape") != 0, gain / F.col("baseline_mape")).alias("mape_gain_relative"),
    )


def pricing_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing source for price analysis: the raw export with flags if present, else the store."""
    return choose_listing_source(spark, data_dir)


PRICING_SOURCE_FALLBACK_SQL = "SELECT * FROM rental_listings"


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings fit for price analysis with log mileage, quartile bin, 0/1 flags and equipment score."""
    return Pricing(spark, data_dir).clean


_FLAG_SUM = " + ".join(f"CAST({f} AS INTEGER)" for f in EQUIPMENT_FLAGS)
_FLAG_INTS = ", ".join(f"CAST({f} AS INTEGER) AS {f}" for f in EQUIPMENT_FLAGS)

CLEAN_CTE = f"""
kept AS (
  SELECT * FROM rental_listings
  WHERE rental_price_per_day > 0 AND rental_price_per_day < 500 AND mileage >= 0 AND engine_power > 0
),
edges AS (
  SELECT quantile_cont(mileage, 0.25::DOUBLE) AS q1, quantile_cont(mileage, 0.5::DOUBLE) AS q2,
    quantile_cont(mileage, 0.75::DOUBLE) AS q3 FROM kept
),
clean AS (
  SELECT listing_id, model_key, mileage, engine_power, fuel, paint_color, car_type, {_FLAG_INTS},
    rental_price_per_day, ln(1 + mileage) AS log_mileage,
    CASE WHEN mileage <= q1 THEN 'Q1_low' WHEN mileage <= q2 THEN 'Q2' WHEN mileage <= q3 THEN 'Q3' ELSE 'Q4_high' END
      AS mileage_bin,
    CAST({_FLAG_SUM} AS INTEGER) AS config_score
  FROM kept, edges
)
"""

CLEAN_LISTINGS_SQL = "WITH " + CLEAN_CTE.strip() + "\nSELECT * FROM clean"


def rent_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlations between rent, mileage, log mileage, engine power and equipment score."""
    return Pricing(spark, data_dir).correlation()


_VARS = pricing.CORRELATION_VARIABLES
_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {v}) + (count(*) OVER (PARTITION BY {v}) - 1) / 2.0 AS r_{v}" for v in _VARS
)
_CORR_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature, "
    + ", ".join(
        f"{r_even(f'covar_pop(r_{a}, r_{b}) / nullif(stddev_pop(r_{a}) * stddev_pop(r_{b}), 0)', 3)} AS {b}"
        for b in _VARS
    )
    + " FROM ranks"
    for a in _VARS
)
RENT_SPEARMAN_MATRIX_SQL = "WITH " + CLEAN_CTE.strip() + f",\nranks AS (SELECT {_RANKS} FROM clean)\n" + _CORR_ROWS


def _factor_sql(column: str) -> str:
    return (
        "WITH "
        + CLEAN_CTE.strip()
        + f"""
SELECT {column}, count(*) AS count,
  {r_even("avg(rental_price_per_day)", 2)} AS avg_rent,
  {r_even("median(rental_price_per_day)", 2)} AS median_rent,
  {r_even("stddev_samp(rental_price_per_day)", 2)} AS std_rent
FROM clean WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY median_rent DESC, {column}
"""
    )


def rent_by_car_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and spread of daily rent per body type, highest median first."""
    return Pricing(spark, data_dir).by("car_type")


RENT_BY_CAR_TYPE_SQL = _factor_sql("car_type")


def rent_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and spread of daily rent per fuel, highest median first."""
    return Pricing(spark, data_dir).by("fuel")


RENT_BY_FUEL_SQL = _factor_sql("fuel")


def rent_by_mileage_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and spread of daily rent per mileage quartile, highest median first."""
    return Pricing(spark, data_dir).by("mileage_bin")


RENT_BY_MILEAGE_BIN_SQL = _factor_sql("mileage_bin")


def equipment_rent_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent with and without each equipment option, and its lift over the overall median."""
    return Pricing(spark, data_dir).lift()


_LIFT_UNION = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CASE WHEN {f} = 1 THEN 'yes' ELSE 'no' END AS value, rental_price_per_day FROM clean"
    f" WHERE {f} IS NOT NULL"
    for f in EQUIPMENT_FLAGS
)
LIFT_CTE = f"""
flags_long AS ({_LIFT_UNION}),
overall AS (SELECT median(rental_price_per_day) AS m FROM clean),
equipment_rent_lift AS (
  SELECT feature, value, count(*) AS count,
    {r_even("median(rental_price_per_day)", 2)} AS median_rent,
    {r_even("median(rental_price_per_day) - any_value(overall.m)", 2)} AS lift_vs_overall
  FROM flags_long, overall GROUP BY feature, value
)
"""
EQUIPMENT_RENT_LIFT_SQL = (
    "WITH " + CLEAN_CTE.strip() + ",\n" + LIFT_CTE.strip()
    + "\nSELECT * FROM equipment_rent_lift ORDER BY lift_vs_overall DESC, feature, value"
)


def price_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three numeric rent correlations, dearest and cheapest body type, top equipment premium."""
    return Pricing(spark, data_dir).drivers()


_CORR_WITH_RENT = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS name, "
    + r_even(f"covar_pop(r_rental_price_per_day, r_{v}) / nullif(stddev_pop(r_rental_price_per_day) * stddev_pop(r_{v}), 0)", 3)
    + " AS value FROM ranks"
    for v in _VARS[1:]
)
PRICE_DRIVER_SUMMARY_SQL = (
    "WITH " + CLEAN_CTE.strip() + ",\n" + LIFT_CTE.strip()
    + f""",
ranks AS (SELECT {_RANKS} FROM clean),
corr_rent AS ({_CORR_WITH_RENT}),
car AS (
  SELECT car_type, {r_even("median(rental_price_per_day)", 2)} AS median_rent FROM clean
  WHERE car_type IS NOT NULL GROUP BY car_type
)
SELECT 'numeric' AS kind, CAST(rn AS INTEGER) AS rank, name, value FROM (
  SELECT name, value, row_number() OVER (ORDER BY abs(value) DESC, name) AS rn FROM corr_rent WHERE value IS NOT NULL
) WHERE rn <= 3
UNION ALL
SELECT 'dearest_car_type', 1, car_type, median_rent FROM (
  SELECT *, row_number() OVER (ORDER BY median_rent DESC, car_type) AS rn FROM car) WHERE rn = 1
UNION ALL
SELECT 'cheapest_car_type', 1, car_type, median_rent FROM (
  SELECT *, row_number() OVER (ORDER BY median_rent ASC, car_type) AS rn FROM car) WHERE rn = 1
UNION ALL
SELECT 'top_equipment', 1, feature || '=' || value, lift_vs_overall FROM (
  SELECT *, row_number() OVER (ORDER BY lift_vs_overall DESC, feature, value) AS rn FROM equipment_rent_lift
  WHERE lift_vs_overall IS NOT NULL) WHERE rn = 1
"""
)


def approx_mileage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mileage quartile edges from an approximate sketch, with exact bin counts under them."""
    return pricing.approx_mileage_quartiles(Pricing(spark, data_dir).clean)


def rent_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of cleaned listings; membership depends only on seed and listing_id."""
    return Pricing(spark, data_dir).split.select("listing_id", "is_test")


SPLIT_CTE = """
hashed AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(listing_id AS VARCHAR)), listing_id) AS r,
    count(*) OVER () AS n
  FROM clean
),
split AS (SELECT *, r <= ceil(0.2::DOUBLE * n) AS is_test FROM hashed)
"""
RENT_TRAIN_TEST_SPLIT_SQL = "WITH " + CLEAN_CTE.strip() + ",\n" + SPLIT_CTE.strip() + "\nSELECT listing_id, is_test FROM split"


def rent_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings with the rule price: training median of the body type, else overall."""
    return Pricing(spark, data_dir).baseline()


RENT_MEDIAN_BASELINE_SQL = (
    "WITH " + CLEAN_CTE.strip() + ",\n" + SPLIT_CTE.strip()
    + """,
by_type AS (
  SELECT car_type, median(rental_price_per_day) AS m FROM split WHERE NOT is_test AND car_type IS NOT NULL GROUP BY car_type
),
overall AS (SELECT median(rental_price_per_day) AS m FROM split WHERE NOT is_test)
SELECT s.listing_id, s.car_type, s.rental_price_per_day AS y_true, coalesce(b.m, o.m) AS y_pred_baseline,
  s.rental_price_per_day - coalesce(b.m, o.m) AS error_baseline
FROM split s LEFT JOIN by_type b ON s.car_type = b.car_type, overall o
WHERE s.is_test
"""
)


def in_sample_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned listing with the median rent of all cleaned listings of its body type."""
    clean = Pricing(spark, data_dir).clean
    by_type = clean.where(F.col("car_type").isNotNull()).groupBy("car_type").agg(
        F.median("rental_price_per_day").alias("baseline_rent")
    )
    return clean.join(F.broadcast(by_type), "car_type", "left").select(
        "listing_id", "car_type", "rental_price_per_day", "baseline_rent"
    )


IN_SAMPLE_MEDIAN_BASELINE_SQL = (
    "WITH " + CLEAN_CTE.strip()
    + """
SELECT listing_id, car_type, rental_price_per_day,
  CASE WHEN car_type IS NOT NULL THEN median(rental_price_per_day) OVER (PARTITION BY car_type) END AS baseline_rent
FROM clean
"""
)


def rent_ridge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge rent predictions for test listings, fitted on training listings only."""
    return Pricing(spark, data_dir).ridge_predictions()


def rent_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients by feature on the standardised or 0/1 scale, largest magnitude first."""
    return Pricing(spark, data_dir).importance()


def rent_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAPE, RMSE, MAE and R2 of the rule baseline and the ridge model."""
    return Pricing(spark, data_dir).metrics()


def rent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test listing: features, actual rent, both predictions and both errors."""
    return Pricing(spark, data_dir).predictions()


def pricing_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE improvement of the ridge model over the rule baseline."""
    return pricing_gain(Pricing(spark, data_dir).metrics())


def guide_rents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Price guidance job: writes the guidance table and its error figures, and returns the table."""
    guidance, report = price_guidance(Pricing(spark, data_dir).clean)
    guidance.write.parquet(f"{out_dir}/rent_guidance")
    schema = ", ".join(f"{k} double" for k in report)
    spark.createDataFrame([tuple(report.values())], schema).coalesce(1).write.json(f"{out_dir}/rent_guidance_errors")
    return spark.read.parquet(f"{out_dir}/rent_guidance")


def rent_guidance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily rent and reference range of every listing, marking those asked below or above it."""
    return guide_rents(spark, data_dir, scratch_path(spark, "rent-guidance"))
