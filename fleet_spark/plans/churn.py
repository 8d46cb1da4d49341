"""Churn queries: activity features, RFM segmentation, and the six churn models with their reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.config import CHURN_CATEGORICALS, DEFAULT, FEATURE_SETS, Scenario
from fleet_spark.functions.numerics import round_exact, round_half_even
from fleet_spark.operators import assets, evaluation, features, modeling, segmentation
from fleet_spark.operators.ranking import materialize, row_numbers
from fleet_spark.plans.sqltext import STORE_CTES, money_mean, r_even, r_exact, with_ctes
from fleet_spark.plans.store import FleetInputs
from fleet_spark.sources.tables import INVOICES, input_version, table_path

MODELS = ("Logistic", "RandomForest", "GradientBoosting")


class ChurnData:
    """Churn features of one data folder, materialised once, and the segmentation built on them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        cfg: Scenario = DEFAULT,
        vehicle_month: DataFrame | None = None,
        vehicles: DataFrame | None = None,
    ):
        """From the raw inputs of ``data_dir``, or from stored cost and vehicle tables when given."""
        self.inputs = FleetInputs(spark, data_dir, cfg) if data_dir is not None else None
        self.cfg = cfg
        self._vehicle_month = vehicle_month
        self._vehicles = vehicles
        self._features = None
        self._scores = None
        self._kmeans = None

    @property
    def vehicles(self) -> DataFrame:
        return self._vehicles if self._vehicles is not None else self.inputs.vehicles

    def activity(self) -> DataFrame:
        if self._vehicle_month is not None:
            return features.monthly_activity(self._vehicle_month, self.vehicles)
        return features.monthly_activity(self.inputs.costs, self.inputs.vehicles)

    def vehicle_month(self, windowed: bool = False) -> DataFrame:
        """Vehicle-month maintenance (monthly_activity without the unused cost columns).

        ``windowed`` keeps only the observation and outcome months; on raw invoices the bound
        is a date range on ``InvoiceDate`` that reaches the Parquet scan as a pushed filter.
        """
        if self._vehicle_month is not None:
            vm = self._vehicle_month.select("vehicle_id", "month", "maintenance")
            return features.month_window(vm, self.cfg.observe_start, self.cfg.outcome_end) if windowed else vm
        lines = self.inputs.invoices
        if windowed:
            start = F.lit(f"{self.cfg.observe_start}-01 00:00:00").cast("timestamp_ntz")
            end = F.add_months(F.lit(f"{self.cfg.outcome_end}-01").cast("date"), 1).cast("timestamp_ntz")
            lines = lines.where((F.col("InvoiceDate") >= start) & (F.col("InvoiceDate") < end))
        return assets.vehicle_month_maintenance(lines)

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            vf = features.vehicle_features(self.vehicle_month(windowed=True), self.cfg)
            self._features = materialize(features.churn_features(vf, self.vehicles))
        return self._features

    def all_features(self) -> DataFrame:
        return features.vehicle_features(self.vehicle_month(windowed=True), self.cfg)

    def segments(self) -> DataFrame:
        """Per vehicle: scores, tier, cluster and label."""
        assigned, _ = self.kmeans
        return self.scores.join(assigned.select("vehicle_id", "cluster"), "vehicle_id", "left").select(
            "vehicle_id", "R_score", "F_score", "M_score", "RFM_total", "asset_tier", "cluster", "churned"
        )

    @property
    def scores(self) -> DataFrame:
        if self._scores is None:
            scored = segmentation.add_rfm_scores(self.features, self.cfg.rfm_bins)
            self._scores = materialize(scored.withColumn("asset_tier", segmentation.label_asset_tier()))
        return self._scores

    @property
    def kmeans(self):
        if self._kmeans is None:
            points = segmentation.standardized_rfm(self.features)
            self._kmeans = segmentation.run_kmeans(points, self.cfg.n_clusters, self.cfg.kmeans_starts, self.cfg.seed)
        return self._kmeans

    def model_ready(self) -> DataFrame:
        return features.prepare_churn_features(self.features, self.cfg)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-month maintenance panel with the vehicle's attributes."""
    return ChurnData(spark, data_dir).activity()


MONTHLY_ACTIVITY_SQL = with_ctes(STORE_CTES) + """
SELECT c.vehicle_id, c.month, c.maintenance, v.segment, v.model_year, v.city_id, v.purchase_price, v.fuel_type, v.brand
FROM cost_monthly c JOIN vehicle_asset v ON c.vehicle_id = v.vehicle_id
"""

ANCHOR = features.month_index(DEFAULT.observe_end)
_OBS = "month <= '2022-06'"
_B = f"({ANCHOR} - idx)"


def _win(cond: str) -> str:
    return (
        f"count(*) FILTER (WHERE {_OBS} AND {cond}), "
        f"coalesce(sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS} AND {cond}), 0)"
    )


FEATURE_CTES = f"""
vmo AS (
  SELECT vehicle_id, month, maintenance, CAST(substr(month, 1, 4) AS BIGINT) * 12 + CAST(substr(month, 6, 2) AS BIGINT) AS idx
  FROM cost_monthly WHERE month BETWEEN '2021-01' AND '2023-02'
),
vagg AS (
  SELECT vehicle_id,
    count(*) FILTER (WHERE {_OBS}) AS frequency,
    sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS}) AS cents,
    max(maintenance) FILTER (WHERE {_OBS}) AS max_m,
    stddev_samp(maintenance) FILTER (WHERE {_OBS}) AS sd,
    max(idx) FILTER (WHERE {_OBS}) AS last_idx,
    min(idx) FILTER (WHERE {_OBS}) AS first_idx,
    count(*) FILTER (WHERE {_OBS} AND {_B} < 3) AS a3,
    coalesce(sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS} AND {_B} < 3), 0) AS c3,
    count(*) FILTER (WHERE {_OBS} AND {_B} < 6) AS a6,
    coalesce(sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS} AND {_B} < 6), 0) AS c6,
    count(*) FILTER (WHERE {_OBS} AND {_B} >= 9) AS ae9,
    coalesce(sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS} AND {_B} >= 9), 0) AS ce9,
    count(*) FILTER (WHERE {_OBS} AND {_B} < 9) AS al9,
    coalesce(sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE {_OBS} AND {_B} < 9), 0) AS cl9,
    count(*) FILTER (WHERE month >= '2022-07') AS outcome_months
  FROM vmo GROUP BY vehicle_id HAVING count(*) FILTER (WHERE {_OBS}) > 0
),
vfeat AS (
  SELECT vehicle_id, frequency,
    {r_even("cents / 100.0", 2)} AS monetary,
    {r_even("cents / 100.0 / frequency", 2)} AS avg_maintenance,
    {r_even("max_m", 2)} AS max_maintenance,
    {r_even("coalesce(sd, 0.0)", 2)} AS std_maintenance,
    {ANCHOR} - last_idx AS recency_months,
    {ANCHOR} - first_idx + 1 AS tenure_months,
    {r_even(f"frequency / ({ANCHOR} - first_idx + 1)", 3)} AS active_density,
    a3 AS active_months_last3m, c3 / 100.0 AS maint_last3m,
    a6 AS active_months_last6m, c6 / 100.0 AS maint_last6m,
    ae9 AS active_months_early9m, ce9 / 100.0 AS maint_early9m,
    al9 AS active_months_late9m, cl9 / 100.0 AS maint_late9m,
    {r_even("(cl9 / 100.0 + 1.0) / nullif(ce9 / 100.0 + 1.0, 0)", 3)} AS maint_trend_ratio,
    {r_even("(al9 + 1) / nullif(ae9 + 1, 0)", 3)} AS active_trend_ratio,
    CAST(CASE WHEN outcome_months = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned
  FROM vagg
),
churn_features AS (
  SELECT f.vehicle_id, frequency, monetary, avg_maintenance, max_maintenance, std_maintenance, recency_months,
    tenure_months, active_density, active_months_last3m, maint_last3m, active_months_last6m, maint_last6m,
    maint_trend_ratio, active_trend_ratio, v.segment, v.model_year, v.city_id, v.purchase_price, v.fuel_type, v.brand,
    churned
  FROM vfeat f JOIN vehicle_asset v ON f.vehicle_id = v.vehicle_id
)
"""


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary features per vehicle over the observation window."""
    return ChurnData(spark, data_dir).all_features().select(*features.RFM_COLUMNS)


RFM_FEATURES_SQL = with_ctes(STORE_CTES, FEATURE_CTES) + "SELECT " + ", ".join(features.RFM_COLUMNS) + " FROM vfeat"


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and early-versus-late activity and spend per vehicle, with trend ratios."""
    return ChurnData(spark, data_dir).all_features().select(*features.TREND_COLUMNS)


TREND_FEATURES_SQL = with_ctes(STORE_CTES, FEATURE_CTES) + "SELECT " + ", ".join(features.TREND_COLUMNS) + " FROM vfeat"


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed vehicle: RFM and trend features, attributes and the outcome-window churn label."""
    return churn_data(spark, data_dir).features


CHURN_FEATURES_SQL = with_ctes(STORE_CTES, FEATURE_CTES) + "SELECT * FROM churn_features"


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of recency, frequency and monetary."""
    return features.describe_rfm(churn_data(spark, data_dir).features)


_DESC_ROWS = []
for _stat, _expr in (
    ("count", "CAST(count({c}) AS DOUBLE)"),
    ("mean", "(sum(CAST(round({c} * 10000.0) AS BIGINT)) / 10000.0 / count({c}))"),
    ("std", "stddev_samp({c})"),
    ("min", "CAST(min({c}) AS DOUBLE)"),
    ("25%", "quantile_cont({c}, 0.25::DOUBLE)"),
    ("50%", "quantile_cont({c}, 0.5::DOUBLE)"),
    ("75%", "quantile_cont({c}, 0.75::DOUBLE)"),
    ("max", "CAST(max({c}) AS DOUBLE)"),
):
    _DESC_ROWS.append(
        f"SELECT '{_stat}' AS stat, "
        + ", ".join(f"{r_even(_expr.format(c=c), 2)} AS {c}" for c in ("recency_months", "frequency", "monetary"))
        + " FROM churn_features"
    )
RFM_DESCRIBE_SQL = with_ctes(STORE_CTES, FEATURE_CTES) + "\nUNION ALL\n".join(_DESC_ROWS)


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed vehicles, churn rate and mean R, F, M of churned versus retained vehicles."""
    return features.churn_overview(churn_data(spark, data_dir).features)


_OVERVIEW = "\nUNION ALL\n".join(
    f"""SELECT '{g}' AS "group", count(*) FILTER (WHERE {cond}) AS vehicles,
  avg(CAST(churned AS DOUBLE)) FILTER (WHERE {cond}) AS churn_rate,
  {r_even(f"avg(recency_months) FILTER (WHERE {cond})", 2)} AS avg_recency,
  {r_even(f"avg(frequency) FILTER (WHERE {cond})", 2)} AS avg_frequency,
  {r_even(money_mean("monetary", cond), 2)} AS avg_monetary
FROM churn_features"""
    for g, cond in (("all", "TRUE"), ("churned", "churned = 1"), ("retained", "churned = 0"))
)
CHURN_OVERVIEW_SQL = with_ctes(STORE_CTES, FEATURE_CTES) + _OVERVIEW


def churn_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready churn rows: vehicle age, log spend, home-city fleet size, filled categoricals."""
    return features.model_feature_view(churn_data(spark, data_dir).model_ready())


_REQUIRED = (
    "recency_months frequency log_monetary avg_maintenance max_maintenance vehicle_age purchase_price city_fleet_size "
    "tenure_months active_density std_maintenance active_months_last3m active_months_last6m maint_last3m maint_last6m "
    "maint_trend_ratio active_trend_ratio churned"
).split()
MODEL_READY_CTE = f"""
fleet AS (SELECT city_id, count(*) AS city_fleet_size FROM churn_features WHERE city_id IS NOT NULL GROUP BY city_id),
prepared AS (
  SELECT cf.*, 2022 - cf.model_year AS vehicle_age,
    CASE WHEN cf.monetary > -1 THEN ln(1 + cf.monetary) END AS log_monetary, f.city_fleet_size,
    coalesce(cf.segment, 'Unknown') AS segment_f, coalesce(cf.fuel_type, 'Unknown') AS fuel_type_f
  FROM churn_features cf LEFT JOIN fleet f ON cf.city_id = f.city_id
),
model_ready AS (
  SELECT vehicle_id, recency_months, frequency, log_monetary, avg_maintenance, max_maintenance, vehicle_age,
    purchase_price, city_fleet_size, segment_f AS segment, fuel_type_f AS fuel_type, churned
  FROM prepared WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)}
)
"""
CHURN_MODEL_FEATURES_SQL = with_ctes(STORE_CTES, FEATURE_CTES, MODEL_READY_CTE) + "SELECT * FROM model_ready"


def rolling_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend, tenure and churn label per vehicle for every anchor 2018-06..2022-12."""
    c = ChurnData(spark, data_dir)
    return features.rolling_rfm_snapshots(c.vehicle_month(), "2018-06", "2022-12")


ROLLING_RFM_SNAPSHOTS_SQL = with_ctes(
    STORE_CTES,
    """
anchors AS (SELECT a AS aidx FROM range(2018 * 12 + 6, 2022 * 12 + 12 + 1) t(a)),
vmi AS (
  SELECT vehicle_id, maintenance, CAST(substr(month, 1, 4) AS BIGINT) * 12 + CAST(substr(month, 6, 2) AS BIGINT) AS idx
  FROM cost_monthly
),
snap AS (
  SELECT aidx, vehicle_id,
    count(*) FILTER (WHERE idx BETWEEN aidx - 17 AND aidx) AS frequency,
    sum(CAST(round(maintenance * 100.0) AS BIGINT)) FILTER (WHERE idx BETWEEN aidx - 17 AND aidx) AS cents,
    max(idx) FILTER (WHERE idx BETWEEN aidx - 17 AND aidx) AS last_idx,
    min(idx) FILTER (WHERE idx BETWEEN aidx - 17 AND aidx) AS first_idx,
    count(*) FILTER (WHERE idx BETWEEN aidx + 1 AND aidx + 8) AS outcome_months
  FROM anchors JOIN vmi ON vmi.idx BETWEEN anchors.aidx - 17 AND anchors.aidx + 8
  GROUP BY aidx, vehicle_id
)
""",
) + f"""
SELECT printf('%04d-%02d', (aidx - 1) // 12, (aidx - 1) % 12 + 1) AS anchor_month, vehicle_id,
  aidx - last_idx AS recency_months, frequency, {r_even("cents / 100.0", 2)} AS monetary,
  aidx - first_idx + 1 AS tenure_months, CAST(CASE WHEN outcome_months = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM snap WHERE frequency > 0
"""


SCORE_COLUMNS = ("vehicle_id", "recency_months", "frequency", "monetary", "churned", "R_score", "F_score", "M_score", "RFM_total")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-count recency, frequency and monetary scores 1..4 per observed vehicle, and their total."""
    return churn_data(spark, data_dir).scores.select(*SCORE_COLUMNS)


def _score(r: str) -> str:
    return f"CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (({r} - 1) * 4 + n - 2) // (n - 1)) END AS INTEGER)"


SCORES_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (ORDER BY recency_months DESC, vehicle_id) AS rr,
    row_number() OVER (ORDER BY frequency, vehicle_id) AS rf,
    row_number() OVER (ORDER BY monetary, vehicle_id) AS rm, count(*) OVER () AS n
  FROM churn_features
),
scores AS (
  SELECT vehicle_id, recency_months, frequency, monetary, churned,
    {_score("rr")} AS R_score, {_score("rf")} AS F_score, {_score("rm")} AS M_score,
    {_score("rr")} + {_score("rf")} + {_score("rm")} AS RFM_total
  FROM ranked
),
tiers AS (
  SELECT *, CASE WHEN (R_score + F_score) / 2.0 >= 3 AND M_score >= 3 THEN 'active_high_spend'
    WHEN (R_score + F_score) / 2.0 >= 3 THEN 'active_low_cost'
    WHEN M_score >= 3 THEN 'dormant_high_cost' ELSE 'dormant_review' END AS asset_tier
  FROM scores
)
"""
RFM_SCORES_SQL = with_ctes(STORE_CTES, FEATURE_CTES, SCORES_CTE) + "SELECT * FROM scores"


def asset_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based asset tier per observed vehicle from its activity and spend scores."""
    return churn_data(spark, data_dir).scores.select("vehicle_id", "R_score", "F_score", "M_score", "asset_tier")


ASSET_TIERS_SQL = (
    with_ctes(STORE_CTES, FEATURE_CTES, SCORES_CTE) + "SELECT vehicle_id, R_score, F_score, M_score, asset_tier FROM tiers"
)


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean recency, frequency, spend and churn rate of each asset tier, riskiest first."""
    return segmentation.group_profile(churn_data(spark, data_dir).scores, "asset_tier")


TIER_PROFILE_SQL = with_ctes(STORE_CTES, FEATURE_CTES, SCORES_CTE) + f"""
SELECT asset_tier, count(*) AS vehicle_cnt, {r_even("avg(recency_months)", 3)} AS avg_recency,
  {r_even("avg(frequency)", 3)} AS avg_frequency, {r_even(money_mean("monetary"), 3)} AS avg_monetary,
  {r_even("avg(CAST(churned AS DOUBLE))", 3)} AS churn_rate
FROM tiers GROUP BY asset_tier ORDER BY churn_rate DESC, asset_tier
"""


def rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four K-means clusters on standardised recency, frequency and log spend, best of ten starts."""
    assigned, inertia = churn_data(spark, data_dir).kmeans
    return segmentation.kmeans_result(assigned, inertia)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean recency, frequency, spend and churn rate of each K-means cluster."""
    return cluster_profile_of(churn_data(spark, data_dir))


def cluster_profile_of(data: ChurnData) -> DataFrame:
    assigned, _ = data.kmeans
    joined = assigned.select("vehicle_id", "cluster").join(data.features, "vehicle_id")
    return segmentation.group_profile(joined, "cluster")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette on a seeded sample of at most 5,000 vehicles, and the inertia."""
    c = churn_data(spark, data_dir)
    assigned, inertia = c.kmeans
    sil, size = segmentation.silhouette(assigned, c.cfg.silhouette_sample, c.cfg.seed)
    one = spark.range(1).select(
        round_exact(F.lit(sil).cast("double"), 3).alias("silhouette"),
        F.lit(size).cast("long").alias("sample_size"),
        round_exact(F.lit(inertia), 1).alias("inertia"),
    )
    return one


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of model-ready vehicles that keeps the churn mix."""
    return churn_split(churn_data(spark, data_dir)).select("vehicle_id", "churned", "is_test")


def churn_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics and AUC of the stand-in score recency / 17 over all model-ready vehicles."""
    ready = churn_data(spark, data_dir).model_ready()
    p = F.least(F.greatest(F.col("recency_months") / F.lit(17.0), F.lit(0.0)), F.lit(1.0))
    scored = ready.select("churned", p.alias("p"))
    return evaluation.classification_metrics(scored, "churned", "p", 0.5).drop("_auc")


CHURN_CLASSIFICATION_METRICS_SQL = with_ctes(
    STORE_CTES,
    FEATURE_CTES,
    MODEL_READY_CTE,
    """
sc AS (SELECT churned, least(greatest(recency_months / 17.0, 0.0), 1.0) AS p FROM model_ready),
rk AS (SELECT churned, p, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS ar FROM sc),
agg AS (
  SELECT sum(ar) FILTER (WHERE churned = 1) AS rs,
    count(*) FILTER (WHERE churned = 1) AS np, count(*) FILTER (WHERE churned = 0) AS nn,
    count(*) FILTER (WHERE churned = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE churned = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (WHERE churned = 1 AND p < 0.5) AS fn, count(*) FILTER (WHERE churned = 0 AND p < 0.5) AS tn
  FROM rk
),
m AS (
  SELECT *, CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS prec, coalesce(tp / nullif(tp + fn, 0), 0.0) AS rec
  FROM agg
)
""",
) + f"""
SELECT {r_exact("auc", 3)} AS AUC, {r_exact("coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0)", 3)} AS Accuracy,
  {r_exact("prec", 3)} AS Precision, {r_exact("rec", 3)} AS Recall,
  {r_exact("coalesce(2.0 * prec * rec / nullif(prec + rec, 0), 0.0)", 3)} AS F1
FROM m
"""


class _Latest:
    """Results by application, data folder and scenario, each kept until the folder's invoice files change."""

    def __init__(self):
        self._kept: dict = {}

    def get(self, spark: SparkSession, data_dir: str, cfg: Scenario, build):
        files = input_version(spark, table_path(data_dir, INVOICES))
        key = spark.sparkContext.applicationId, data_dir, repr(cfg)
        if key not in self._kept or self._kept[key][0] != files:
            self._kept[key] = files, build()
        return self._kept[key][1]


_DATA, _MODELS = _Latest(), _Latest()


def churn_data(spark: SparkSession, data_dir: str, cfg: Scenario = DEFAULT) -> ChurnData:
    """Churn features of a data folder, materialised once for each state of its invoice files."""
    return _DATA.get(spark, data_dir, cfg, lambda: ChurnData(spark, data_dir, cfg))


def churn_split(data: ChurnData) -> DataFrame:
    """Model-ready vehicles with ``is_test``; no model is needed for it."""
    return modeling.seeded_split(data.model_ready(), "vehicle_id", data.cfg.test_share, data.cfg.seed, label="churned")


class ChurnModels:
    """One stratified split and six churn models with their test-set scores; each model is fitted when first needed.

    ``max_fit_vehicles`` may bound the training vehicles used to fit; every test vehicle is scored.
    """

    def __init__(self, data: ChurnData):
        self.data = data
        cfg = data.cfg
        self.split = materialize(churn_split(data))
        train = self.split.where(~F.col("is_test")).withColumn("label", F.col("churned").cast("double"))
        self.train = modeling.bounded_rows(train, "vehicle_id", cfg.max_fit_vehicles, cfg.seed)
        self.test = self.split.where(F.col("is_test")).withColumn("label", F.col("churned").cast("double"))
        self.specs = {
            name: modeling.fit_feature_spec(self.train, cols, CHURN_CATEGORICALS) for name, cols in FEATURE_SETS.items()
        }
        self.models = {}
        self._scores = {}

    def fit(self, *jobs: tuple[str, str]) -> None:
        """Fits those of the (feature set, model) pairs that are not fitted yet, side by side."""
        missing = [job for job in jobs if job not in self.models]
        if missing:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                self.models.update(zip(missing, pool.map(lambda job: self._fit(*job), missing)))

    def scores_of(self, model: str) -> DataFrame:
        """Test vehicles scored by one kind of model on each feature set."""
        if model not in self._scores:
            self.fit(*[(fs, model) for fs in FEATURE_SETS])
            scored = [
                self.score(fs, self.models[fs, model], self.test).select(
                    F.lit(fs).alias("feature_set"), F.lit(model).alias("model"), "vehicle_id", "churned", "churn_probability"
                )
                for fs in FEATURE_SETS
            ]
            self._scores[model] = materialize(reduce(DataFrame.unionByName, scored))
        return self._scores[model]

    @cached_property
    def scored(self) -> DataFrame:
        self.fit(*[(fs, m) for fs in FEATURE_SETS for m in MODELS])
        return reduce(DataFrame.unionByName, [self.scores_of(m) for m in MODELS])

    @cached_property
    def leaderboard(self) -> DataFrame:
        board = evaluation.classification_metrics(
            self.scored, "churned", "churn_probability", self.data.cfg.threshold, ["feature_set", "model"]
        )
        return materialize(board.orderBy(F.col("_auc").desc_nulls_last(), "feature_set", "model"))

    @cached_property
    def best(self) -> tuple[str, str]:
        first = self.leaderboard.first()
        return first["feature_set"], first["model"]

    def _fit(self, feature_set: str, model: str):
        cfg = self.data.cfg
        feats = self.specs[feature_set].transform(self.train, ["vehicle_id", "label"])
        if model == "Logistic":
            return modeling.fit_logistic(feats, "label", cfg.logistic_c)
        if model == "RandomForest":
            return modeling.fit_random_forest(feats, "label", cfg.forest_trees, cfg.forest_min_leaf, cfg.seed)
        return modeling.fit_gradient_boosting(
            feats, "label", cfg.boosting_rounds, cfg.boosting_depth, cfg.boosting_rate, cfg.seed
        )

    def score(self, feature_set: str, model, rows: DataFrame, keep=("vehicle_id", "churned")) -> DataFrame:
        feats = self.specs[feature_set].transform(rows, list(keep))
        return modeling.positive_probability(model, feats).drop("features")

    def best_scores(self) -> DataFrame:
        fs, m = self.best
        return self.scores_of(m).where(F.col("feature_set") == fs).select("vehicle_id", "churned", "churn_probability")


def churn_models(spark: SparkSession, data_dir: str, cfg: Scenario = DEFAULT) -> ChurnModels:
    """Churn models of a data folder, each fitted once for each state of its invoice files."""
    return _MODELS.get(spark, data_dir, cfg, lambda: ChurnModels(churn_data(spark, data_dir, cfg)))


def _model_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return churn_models(spark, data_dir).scores_of(model).select("feature_set", "vehicle_id", "churned", "churn_probability")


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic churn model per feature set: test vehicles with their churn probability."""
    return _model_scores(spark, data_dir, "Logistic")


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest churn model per feature set: test vehicles with their churn probability."""
    return _model_scores(spark, data_dir, "RandomForest")


def churn_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted churn model per feature set: test vehicles with their churn probability."""
    return _model_scores(spark, data_dir, "GradientBoosting")


def churn_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC, accuracy, precision, recall and F1 of the six models, best first."""
    return churn_models(spark, data_dir).leaderboard.drop("_auc")


def churn_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile table of the chosen model on test vehicles."""
    return evaluation.decile_lift(churn_models(spark, data_dir).best_scores(), "churned", "churn_probability", "vehicle_id")


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each of the six churn models on the test vehicles."""
    scored = churn_models(spark, data_dir).scored
    return evaluation.roc_curve(scored, "churned", "churn_probability", ["feature_set", "model"])


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the full-feature logistic model, largest magnitude first."""
    return logistic_coefficients_of(churn_models(spark, data_dir), spark)


def logistic_coefficients_of(cm: "ChurnModels", spark: SparkSession) -> DataFrame:
    cm.fit(("RFM_plus_trend", "Logistic"))
    spec = cm.specs["RFM_plus_trend"]
    model = cm.models[("RFM_plus_trend", "Logistic")]
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = [(n, c, abs(c)) for n, c in zip(spec.names, coefs)]
    df = spark.createDataFrame(rows, "feature string, coef double, abs_coef double")
    return df.select("feature", round_half_even("coef", 4).alias("coef"), "abs_coef").orderBy(F.col("abs_coef").desc(), "feature")


def permutation_importance(cm: ChurnModels, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean and population deviation of the test AUC drop when each input column is shuffled.

    Each repeat is one permutation of the test rows: the row at position i (by vehicle id) gets a
    donor, the row at position i in seeded-hash order, and every column in turn takes the donor's
    value. Only the repeats are ranked and joined; the columns are expanded after that, in place.
    """
    fs, m = cm.best
    model = cm.models[(fs, m)]
    inputs = list(FEATURE_SETS[fs]) + list(CHURN_CATEGORICALS)
    test = cm.test.select("vehicle_id", "churned", *inputs)
    donors = test.select("vehicle_id", F.struct(*inputs).alias("_donor"), F.explode(F.array(*map(F.lit, range(repeats)))).alias("_rep"))
    donors = donors.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("_rep").cast("string"), F.lit(":"), "vehicle_id")))
    donors = row_numbers(donors, [("_h", True), ("vehicle_id", True)], "_pos", group_by=["_rep"]).select("_rep", "_pos", "_donor")
    joined = row_numbers(test, [("vehicle_id", True)], "_pos").join(donors, "_pos")
    long = joined.withColumn("col", F.explode(F.array(*map(F.lit, inputs))))
    permuted = long.select(
        F.concat_ws(":", "col", F.col("_rep").cast("string")).alias("_variant"), "col", "vehicle_id", "churned",
        *[F.when(F.col("col") == c, F.col(f"_donor.{c}")).otherwise(F.col(c)).alias(c) for c in inputs],
    )
    scored = cm.score(fs, model, permuted, keep=("_variant", "col", "vehicle_id", "churned"))
    aucs = evaluation.auc_by_group(scored, "churned", "churn_probability", ["_variant", "col"])
    base = evaluation.auc_by_group(cm.best_scores(), "churned", "churn_probability").select(F.col("auc").alias("_base"))
    drops = aucs.crossJoin(F.broadcast(base)).withColumn("drop", F.col("_base") - F.col("auc"))
    out = drops.groupBy(F.col("col").alias("feature")).agg(
        round_half_even(F.avg("drop"), 4).alias("auc_drop"), round_half_even(F.stddev_pop("drop"), 4).alias("std")
    )
    return out.orderBy(F.col("auc_drop").desc(), "feature")


def churn_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation importance of each input column of the chosen churn model."""
    cm = churn_models(spark, data_dir)
    return permutation_importance(cm, cm.data.cfg.permutation_repeats, cm.data.cfg.seed)


def churn_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test vehicles ranked by churn probability from the chosen model, with tier and outcome."""
    return risk_list_of(churn_models(spark, data_dir))


def risk_list_of(cm: "ChurnModels") -> DataFrame:
    scores = cm.best_scores().select("vehicle_id", "churn_probability")
    tiers = cm.data.scores.select("vehicle_id", "asset_tier")
    rows = cm.test.select("vehicle_id", "recency_months", "frequency", "log_monetary", "segment", "fuel_type", "churned")
    joined = rows.join(scores, "vehicle_id").join(tiers, "vehicle_id", "left")
    ranked = row_numbers(joined, [("churn_probability", False), ("vehicle_id", True)], "risk_rank")
    return ranked.select(
        F.col("risk_rank").cast("long"),
        "vehicle_id",
        "recency_months",
        "frequency",
        "log_monetary",
        "segment",
        "fuel_type",
        "asset_tier",
        F.col("churned").alias("churned_actual"),
        round_half_even("churn_probability", 4).alias("churn_probability"),
    ).orderBy("risk_rank")


def feature_set_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best rounded test AUC of each feature set and the gain from adding trend features."""
    board = churn_models(spark, data_dir).leaderboard
    agg = board.agg(
        F.max(F.when(F.col("feature_set") == "RFM_only", F.col("AUC"))).alias("best_auc_rfm_only"),
        F.max(F.when(F.col("feature_set") == "RFM_plus_trend", F.col("AUC"))).alias("best_auc_plus_trend"),
    )
    return agg.withColumn("auc_gain", round_exact(F.col("best_auc_plus_trend") - F.col("best_auc_rfm_only"), 3))


def churn_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 rent-model coefficients and top 8 churn drivers by permutation AUC drop."""
    from fleet_spark.plans.pricing import Pricing
    from pyspark.sql import Window

    rent = Pricing(spark, data_dir).importance().select("feature", F.col("coef").alias("value"), F.col("abs_coef").alias("_key"))
    churn = churn_permutation_importance(spark, data_dir).select("feature", F.col("auc_drop").alias("value"), F.col("auc_drop").alias("_key"))
    # each list has one row per model feature: a bounded table
    w_rent = Window.partitionBy(F.lit(0)).orderBy(F.col("_key").desc(), "feature")
    rent = rent.withColumn("rank", F.row_number().over(w_rent)).where(F.col("rank") <= 5).withColumn("source", F.lit("rent_coefficient"))
    churn = churn.withColumn("rank", F.row_number().over(w_rent)).where(F.col("rank") <= 8).withColumn("source", F.lit("churn_auc_drop"))
    cols = ["source", F.col("rank").cast("int").alias("rank"), "feature", "value"]
    return rent.select(*cols).unionByName(churn.select(*cols)).orderBy("source", "rank")


def churn_risk_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: population, churn rate, tier and cluster extremes, best model, targeting gains."""
    return risk_brief_of(churn_models(spark, data_dir))


def risk_brief_of(cm: ChurnModels) -> DataFrame:
    feats = cm.data.features
    pop = feats.agg(F.count(F.lit(1)).alias("vehicles"), F.avg(F.col("churned").cast("double")).alias("churn_rate"))
    tiers = segmentation.group_profile(cm.data.scores, "asset_tier").collect()
    clusters = cluster_profile_of(cm.data).collect()
    board = cm.leaderboard.first()
    lift = evaluation.decile_lift(cm.best_scores(), "churned", "churn_probability", "vehicle_id").collect()
    by_decile = {r["decile"]: r for r in lift}
    first, last = (tiers[0], tiers[-1]) if tiers else (None, None)
    values = {
        "riskiest_tier": first["asset_tier"] if first else None,
        "riskiest_tier_rate": first["churn_rate"] if first else None,
        "safest_tier": last["asset_tier"] if last else None,
        "safest_tier_rate": last["churn_rate"] if last else None,
        "riskiest_cluster": clusters[0]["cluster"] if clusters else None,
        "riskiest_cluster_rate": clusters[0]["churn_rate"] if clusters else None,
        "best_feature_set": board["feature_set"],
        "best_model": board["model"],
        "best_auc": board["AUC"],
        "top_decile_rate": by_decile[1]["churn_rate"] if 1 in by_decile else None,
        "top_decile_lift": by_decile[1]["lift"] if 1 in by_decile else None,
        "top30_capture": by_decile[3]["cum_capture_rate"] if 3 in by_decile else None,
    }
    types = {
        "riskiest_tier": "string", "riskiest_tier_rate": "double", "safest_tier": "string", "safest_tier_rate": "double",
        "riskiest_cluster": "int", "riskiest_cluster_rate": "double", "best_feature_set": "string", "best_model": "string",
        "best_auc": "double", "top_decile_rate": "double", "top_decile_lift": "double", "top30_capture": "double",
    }
    out = pop.select(
        "vehicles",
        "churn_rate",
        *[F.lit(v).cast(types[k]).alias(k) for k, v in values.items()],
    )
    out = out.withColumn("tier_gap", F.col("riskiest_tier_rate") - F.col("safest_tier_rate"))
    order = [
        "vehicles", "churn_rate", "riskiest_tier", "riskiest_tier_rate", "safest_tier", "safest_tier_rate", "tier_gap",
        "riskiest_cluster", "riskiest_cluster_rate", "best_feature_set", "best_model", "best_auc", "top_decile_rate",
        "top_decile_lift", "top30_capture",
    ]
    return out.select(*order)
