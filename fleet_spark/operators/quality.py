"""Store quality reports: row counts, declared-constraint audit and load lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared rules of the store: keys, uniqueness, references and required columns.
PRIMARY_KEYS = {
    "vehicle_asset": ("vehicle_id",),
    "disposal": ("vehicle_id",),
    "getaround_pricing": ("listing_id",),
    "getaround_rental_activity": ("rental_id",),
    "segment_rent_benchmark": ("segment",),
}
UNIQUE_KEYS = {"cost_monthly": ("vehicle_id", "month"), "city_factor": ("city_id", "month")}
FOREIGN_KEYS = (("cost_monthly", "vehicle_id", "vehicle_asset"), ("disposal", "vehicle_id", "vehicle_asset"))
NOT_NULL_ALL = ("vehicle_asset", "cost_monthly", "city_factor", "disposal", "segment_rent_benchmark")
NOT_NULL_SOME = {"getaround_pricing": ("model_key", "rental_price_per_day"), "getaround_rental_activity": ("car_id", "state")}

AUDIT_SCHEMA = "table_name string, rule string, columns string, rows bigint, violations bigint"


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def _key_rule(df: DataFrame, table: str, rule: str, keys) -> DataFrame:
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("_null_keys"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("_distinct"),
    )
    extra = F.col("rows") - F.col("_null_keys") - F.col("_distinct")
    return agg.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(keys)).alias("columns"),
        "rows",
        (F.col("_null_keys") + extra).alias("violations"),
    )


def _not_null_rules(df: DataFrame, table: str, columns) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(
        f"'{table}' AS table_name", "'not null' AS rule", f"stack({len(columns)}, {stack}) AS (columns, violations)", "rows"
    ).select("table_name", "rule", "columns", "rows", F.col("violations").cast("long"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared primary, unique, foreign-key and not-null rules, one row per rule."""
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        if t in tables:
            parts.append(_key_rule(tables[t], t, "primary key", keys))
    for t, keys in UNIQUE_KEYS.items():
        if t in tables:
            parts.append(_key_rule(tables[t], t, "unique", keys))
    for child, col, parent in FOREIGN_KEYS:
        if child in tables and parent in tables:
            c = tables[child]
            missing = c.where(F.col(col).isNotNull()).join(tables[parent].select(col).distinct(), col, "left_anti")
            rows = c.agg(F.count(F.lit(1)).alias("rows"))
            bad = missing.agg(F.count(F.lit(1)).alias("violations"))
            parts.append(
                rows.crossJoin(bad).select(
                    F.lit(child).alias("table_name"), F.lit("foreign key").alias("rule"), F.lit(col).alias("columns"),
                    "rows", "violations",
                )
            )
    for t in NOT_NULL_ALL:
        if t in tables:
            cols = [c for c in tables[t].columns if c != "data_source"]
            parts.append(_not_null_rules(tables[t], t, cols))
    for t, cols in NOT_NULL_SOME.items():
        if t in tables:
            parts.append(_not_null_rules(tables[t], t, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Lineage of each stored table: input it comes from and the rule that derives it.
PROVENANCE = (
    ("vehicle_asset", "maintenance_invoices", "earliest non-null attribute per vehicle; scenario purchase price and date"),
    ("cost_monthly", "maintenance_invoices", "distinct invoices summed per vehicle-month; scenario fixed costs"),
    ("city_factor", "maintenance_invoices, rental_listings", "per city-month fleet size, mean line, market rent, demand index"),
    ("disposal", "maintenance_invoices", "last invoice before the disposal cutoff; residual at the residual rate"),
    ("getaround_pricing", "rental_listings", "eight core listing columns, every listing"),
    ("getaround_rental_activity", "rental_activity", "each rental once, typed ids, renamed gap column"),
    ("segment_rent_benchmark", "rental_listings", "median rent per segment bridged from body types"),
)


def provenance(spark: SparkSession, loaded_at: dt.datetime, source_paths: dict[str, str] | None = None) -> DataFrame:
    """One lineage row per stored table; ``loaded_at`` is the load time given to the job."""
    paths = source_paths or {}
    rows = [
        (i + 1, t, src, ", ".join(paths[s.strip()] for s in src.split(",") if s.strip() in paths) or None, loaded_at, note)
        for i, (t, src, note) in enumerate(PROVENANCE)
    ]
    return spark.createDataFrame(
        rows, "id bigint, table_name string, source_name string, source_url string, loaded_at timestamp, notes string"
    )
