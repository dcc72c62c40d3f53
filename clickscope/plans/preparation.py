"""Preparation jobs: time features, typing, selection, landing checks and the clean typed table."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.time import time_feature_columns
from clickscope.operators import prepare as R
from clickscope.plans.profiling import EVENT_TS_SQL, IMPRESSIONS_WITH_TIME_SQL
from clickscope.schema import IMPRESSION_COLUMNS
from clickscope.sources import csv as csv_source
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_impressions, read_table

log = logging.getLogger(__name__)


def run_name(*parts: str) -> str:
    """Stable folder name for a job over given inputs, so a rerun lands in the same place."""
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def parse_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event timestamp of every impression's hour text, null when malformed."""
    t = time_feature_columns()
    return read_impressions(spark, table_dir).select("id", "hour", t["event_ts"].alias("event_ts"))


def calendar_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Day of month, hour of day and weekday (Monday = 0) of every impression."""
    t = time_feature_columns()
    return read_impressions(spark, table_dir).select(
        "id", *[t[c].alias(c) for c in ("event_day", "event_hour", "day_of_week")]
    )


def time_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekend and business-hour flags of every impression, 0 without a valid time."""
    t = time_feature_columns()
    return read_impressions(spark, table_dir).select("id", t["is_weekend"].alias("is_weekend"),
                                                     t["is_business_hour"].alias("is_business_hour"))


def day_part(spark: SparkSession, table_dir: str) -> DataFrame:
    """Part of the day and its display label of every impression."""
    t = time_feature_columns(with_label=True)
    return read_impressions(spark, table_dir).select("id", t["time_bucket"].alias("time_bucket"),
                                                     t["day_part_label"].alias("day_part_label"))


def cast_by_role(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions cast by the whole-table track's column roles (label and numerics to double, categoricals to text)."""
    roles_df = read_table(spark, table_dir, "column_roles").where(F.col("track") == "spark")
    # One role per column name: a table as wide as the schema, never as long as the data.
    roles = {r["column_name"]: r["role"] for r in roles_df.select("column_name", "role").distinct().collect()}
    return R.cast_by_role(read_impressions(spark, table_dir), roles)


def select_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row key, label and the 21 feature columns; identifiers and landing metadata dropped."""
    return R.select_features(read_impressions(spark, table_dir))


def complete_cases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions with no missing label or modelling column."""
    return R.complete_cases(read_impressions(spark, table_dir))


def typed_preview(spark: SparkSession, table_dir: str, n: int = 150_000) -> DataFrame:
    """The first ``n`` landed impressions by landing time, then id."""
    return R.preview(read_impressions(spark, table_dir), n)


def landing_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Audit of a landed impression table: copies, bad labels, unparsable hours, nulls, late rows."""
    return R.landing_quality(read_impressions(spark, table_dir))


def csv_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions landed as gzip CSV with a header, read back under the explicit schema by column name.

    The impressions are first written as gzip CSV with their columns in
    reverse order, as a landing system with its own column order would.
    """
    out = job_dir(spark, "csv_scan", run_name(table_dir))
    landed = read_impressions(spark, table_dir)
    csv_source.write_csv(landed.select(*reversed(landed.columns)), out, compression="gzip")
    return csv_source.read_impressions_csv(spark, out)


def ingest_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean typed table of labelled impressions: valid rows, one per id, with the parsed event time.

    Bad rows (null or non-0/1 label, unparsable hour) are written to a
    quarantine table with their reason. The typed table is written
    partitioned by event day; a rerun overwrites both with the same rows.
    """
    out = job_dir(spark, "ingest_impressions", run_name(table_dir))
    good, bad = R.split_valid(read_impressions(spark, table_dir))
    typed = R.one_copy_per_key(good).withColumn("event_date", F.to_date("event_ts"))
    typed.write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/typed")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed").select(*IMPRESSION_COLUMNS, "event_ts")


# --- Reference SQL ------------------------------------------------------------

PARSE_HOUR_SQL = f"SELECT id, hour, {EVENT_TS_SQL} AS event_ts FROM ad_impressions"

CALENDAR_PARTS_SQL = f"SELECT id, event_day, event_hour, day_of_week FROM ({IMPRESSIONS_WITH_TIME_SQL}) x"

TIME_FLAGS_SQL = f"SELECT id, is_weekend, is_business_hour FROM ({IMPRESSIONS_WITH_TIME_SQL}) x"

DAY_PART_SQL = f"""
SELECT id, time_bucket,
       CASE time_bucket WHEN 'madrugada' THEN 'Madrugada (00-05h)' WHEN 'manana' THEN 'Mañana (06-11h)'
                        WHEN 'tarde' THEN 'Tarde (12-17h)' WHEN 'noche' THEN 'Noche (18-23h)' END AS day_part_label
FROM ({IMPRESSIONS_WITH_TIME_SQL}) x
"""

_INDEXED = ("C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain", "app_category",
            "device_model", "device_type", "device_conn_type", "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21")

CAST_BY_ROLE_SQL = "SELECT " + ", ".join(
    'CAST(click AS DOUBLE) AS click' if c == "click"
    else f'CAST("{c}" AS VARCHAR) AS "{c}"' if c in _INDEXED
    else f'"{c}"'
    for c in IMPRESSION_COLUMNS
) + " FROM ad_impressions"

SELECT_FEATURES_SQL = (
    "SELECT id, click, hour, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, "
    "device_model, device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21 FROM ad_impressions"
)

COMPLETE_CASES_SQL = "SELECT * FROM ad_impressions WHERE " + " AND ".join(
    f'"{c}" IS NOT NULL' for c in R.MODELLING_COLUMNS
)

TYPED_PREVIEW_SQL = "SELECT * FROM ad_impressions ORDER BY received_at, id LIMIT 150000"

CSV_SCAN_SQL = "SELECT * FROM ad_impressions"

INGEST_IMPRESSIONS_SQL = f"""
SELECT DISTINCT * FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ad_impressions)
WHERE click IN (0, 1) AND event_ts IS NOT NULL
"""

LANDING_QUALITY_SQL = f"""
WITH x AS (SELECT *, {EVENT_TS_SQL} AS ts FROM ad_impressions),
s AS (SELECT count(*) AS r, count(DISTINCT id) AS d, count(*) FILTER (WHERE click IS NULL) AS nl,
             count(*) FILTER (WHERE click IS NOT NULL AND click NOT IN (0, 1)) AS bl,
             count(*) FILTER (WHERE ts IS NULL) AS bh,
             count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 7 HOUR) AS lt FROM x)
SELECT * FROM (
  SELECT 'rows' AS "check", CAST(r AS BIGINT) AS rows FROM s UNION ALL
  SELECT 'distinct_ids', CAST(d AS BIGINT) FROM s UNION ALL
  SELECT 'repeated_copies', CAST(r - d AS BIGINT) FROM s UNION ALL
  SELECT 'null_label', CAST(nl AS BIGINT) FROM s UNION ALL
  SELECT 'bad_label', CAST(bl AS BIGINT) FROM s UNION ALL
  SELECT 'bad_hour', CAST(bh AS BIGINT) FROM s UNION ALL
  SELECT 'late', CAST(lt AS BIGINT) FROM s)
"""
