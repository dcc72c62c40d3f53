"""Profiling jobs over a folder of impression tables.

Each job takes ``(spark, table_dir)``, reads ``ad_impressions`` from that
folder and returns the table behind one chart or report. The SQL constants
beside the jobs state the same results in plain SQL over a view named
``ad_impressions``; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.time import time_feature_columns
from clickscope.operators import profile as P
from clickscope.schema import CODED_COLUMNS, MODEL_CATEGORICALS, TEXT_COLUMNS
from clickscope.sources.tables import read_impressions

# --- SQL building blocks -------------------------------------------------------

# Parsed event time of the hour text: 1-8 ASCII digits, zero-padded to yyMMddHH, year 2000+yy.
EVENT_TS_SQL = (
    "CASE WHEN regexp_full_match(hour, '[0-9]{1,8}') "
    "THEN try_strptime('20' || lpad(hour, 8, '0'), '%Y%m%d%H') END"
)

# Impressions with the derived time features, as a subquery.
IMPRESSIONS_WITH_TIME_SQL = f"""
SELECT t.*,
       CAST(day(event_ts) AS INTEGER) AS event_day,
       CAST(hour(event_ts) AS INTEGER) AS event_hour,
       CAST(isodow(event_ts) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(event_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(event_ts) BETWEEN 8 AND 18 THEN 1 ELSE 0 END AS is_business_hour,
       CASE WHEN hour(event_ts) < 6 THEN 'madrugada' WHEN hour(event_ts) < 12 THEN 'manana'
            WHEN hour(event_ts) < 18 THEN 'tarde' WHEN hour(event_ts) < 24 THEN 'noche' END AS time_bucket
FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ad_impressions) t
"""


def _impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_impressions(spark, table_dir)


# --- The flagship question ----------------------------------------------------

def ctr_by_day_part(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click-through rate in each part of the day over all labelled impressions.

    Rows with an unparsable hour are left out. Each part gets its volume,
    clicks and ctr, and ``below_median`` marks parts whose ctr is below the
    median of the parts' ctr values.
    """
    df = _impressions(spark, table_dir).select(
        "click", time_feature_columns()["time_bucket"].alias("time_bucket")
    )
    rates = P.rate_by_group(df, "time_bucket")
    return P.mark_below_median(rates).select(
        "time_bucket", "volume", "clicks", "ctr", "below_median"
    ).orderBy("ctr", "time_bucket")


CTR_BY_DAY_PART_SQL = f"""
WITH g AS (
  SELECT time_bucket, count(*) AS volume, CAST(sum(click) AS BIGINT) AS clicks
  FROM ({IMPRESSIONS_WITH_TIME_SQL}) x
  WHERE time_bucket IS NOT NULL AND click IS NOT NULL GROUP BY time_bucket)
SELECT time_bucket, volume, clicks, clicks / volume AS ctr,
       clicks / volume < (SELECT median(clicks / volume) FROM g) AS below_median
FROM g ORDER BY ctr, time_bucket
"""


# --- Whole-table reports --------------------------------------------------------

def schema_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Type, missing count and rate, and exact distinct count of every column."""
    return P.schema_report(_impressions(spark, table_dir))


def missing_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing count per column, ascending, with the grand total of missing cells."""
    return P.missing_values(_impressions(spark, table_dir))


def describe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Moments, extremes and exact quartiles for integer columns; count, distinct and mode for text."""
    return P.describe(_impressions(spark, table_dir))


def approx_describe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact moments with sketch quartiles of the integer columns, for tables too large to sort."""
    return P.approx_describe(_impressions(spark, table_dir))


def label_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per label value, null included, with shares and the negative-to-positive ratio."""
    return P.label_distribution(_impressions(spark, table_dir))


def cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct values of the text and coded columns, largest first."""
    return P.cardinality(_impressions(spark, table_dir), list(TEXT_COLUMNS) + list(CODED_COLUMNS))


def high_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct counts of the model's categorical columns, before and after capping."""
    return P.high_cardinality(_impressions(spark, table_dir), list(MODEL_CATEGORICALS))


def capping_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each categorical column loses when capped to its 100 most frequent values."""
    return P.capping_coverage(_impressions(spark, table_dir), list(MODEL_CATEGORICALS))


HISTOGRAM_COLUMNS = ("event_hour", "event_day", "C1", "banner_pos", "device_type", "device_conn_type")


def histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """25-bin equal-width histograms of the time and coded columns, empty bins included."""
    t = time_feature_columns()
    df = _impressions(spark, table_dir).select(
        t["event_hour"].alias("event_hour"), t["event_day"].alias("event_day"),
        "C1", "banner_pos", "device_type", "device_conn_type",
    )
    return P.histogram(df, list(HISTOGRAM_COLUMNS), bins=25)


def ctr_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click-through rate for each hour of the day."""
    df = _impressions(spark, table_dir).select("click", time_feature_columns()["event_hour"].alias("event_hour"))
    return P.rate_by_group(df, "event_hour").select(
        F.col("event_hour").cast("int"), "volume", "clicks", "ctr"
    )


CATEGORY_RATE_COLUMNS = ("device_type", "banner_pos", "device_conn_type")


def ctr_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """ctr and volume per device type, banner position and connection type, marking values below median."""
    return P.ctr_by_category(_impressions(spark, table_dir), list(CATEGORY_RATE_COLUMNS))


def records_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions per day of the month and per part of the day."""
    t = time_feature_columns()
    df = _impressions(spark, table_dir).select(
        t["event_day"].cast("string").alias("event_day"), t["time_bucket"].alias("time_bucket")
    )
    long = df.unpivot([], ["event_day", "time_bucket"], "dimension", "value").where(F.col("value").isNotNull())
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("records"))


CORRELATION_COLUMNS = ("click", "event_day", "event_hour", "day_of_week", "is_weekend", "is_business_hour",
                       "C1", "banner_pos")


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlations of label, time features and two coded columns; lower triangle."""
    t = time_feature_columns()
    df = _impressions(spark, table_dir).select(
        "click", *[t[c].alias(c) for c in CORRELATION_COLUMNS[1:6]], "C1", "banner_pos"
    )
    return P.correlation_matrix(df, list(CORRELATION_COLUMNS))


def dataset_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-row summary: rows, overall ctr, column counts by kind and missing cells."""
    return P.dataset_summary(_impressions(spark, table_dir))


TOP_CATEGORY_COLUMNS = ("site_id", "site_domain", "app_id", "app_domain", "device_model")


def top_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 12 most frequent values of each wide publisher and device column, null counted."""
    return P.top_values(_impressions(spark, table_dir), list(TOP_CATEGORY_COLUMNS), 12)


def top_volume_ctr(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 10 sites and 10 apps with most labelled impressions, with their ctr."""
    return P.top_volume_ctr(_impressions(spark, table_dir), ["site_id", "app_id"], 10)


def narrow_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Smallest signed integer type that holds each integer column."""
    return P.narrow_types(_impressions(spark, table_dir))


def heavy_devices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Device ids holding at least 1% of impressions: the hot keys that skew joins and groupings."""
    return P.heavy_keys(_impressions(spark, table_dir), "device_id", 0.01)


# --- Reference SQL ------------------------------------------------------------

_ALL_COLUMNS = ("id", "click", "hour", "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
                "app_domain", "app_category", "device_id", "device_ip", "device_model", "device_type",
                "device_conn_type", "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21", "received_at")


def _union(template: str, columns) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


MISSING_VALUES_SQL = f"""
WITH m AS ({_union("SELECT '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS missing_count FROM ad_impressions", _ALL_COLUMNS)})
SELECT column_name, missing_count, CAST(sum(missing_count) OVER () AS BIGINT) AS total_missing,
       CAST(row_number() OVER (ORDER BY missing_count, column_name) AS INTEGER) AS rank
FROM m
"""

LABEL_DISTRIBUTION_SQL = """
WITH c AS (SELECT click, count(*) AS cnt FROM ad_impressions GROUP BY click),
     t AS (SELECT sum(cnt) AS total, sum(CASE WHEN click = 0 THEN cnt END) AS neg,
                  sum(CASE WHEN click = 1 THEN cnt END) AS pos FROM c)
SELECT click, CAST(cnt AS BIGINT) AS count, round_even(cnt / total, 4) AS share,
       round_even(100.0 * cnt / total, 2) AS percentage,
       CASE WHEN pos IS NULL OR pos = 0 THEN NULL ELSE coalesce(neg, 0) / pos END AS neg_pos_ratio
FROM c, t
"""

CARDINALITY_SQL = f"""
WITH d AS ({_union("SELECT '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") AS BIGINT) AS n_unique FROM ad_impressions", TEXT_COLUMNS + CODED_COLUMNS)})
SELECT column_name, n_unique, CAST(row_number() OVER (ORDER BY n_unique DESC, column_name) AS INTEGER) AS rank FROM d
"""

CTR_BY_HOUR_SQL = f"""
SELECT event_hour, count(*) AS volume, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr
FROM ({IMPRESSIONS_WITH_TIME_SQL}) x
WHERE event_hour IS NOT NULL AND click IS NOT NULL GROUP BY event_hour
"""

CTR_BY_CATEGORY_SQL = f"""
WITH l AS ({_union("SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS category, click FROM ad_impressions", CATEGORY_RATE_COLUMNS)}),
g AS (SELECT column_name, category, count(*) AS volume, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr
      FROM l WHERE category IS NOT NULL AND click IS NOT NULL GROUP BY column_name, category)
SELECT column_name, category, volume, clicks, ctr,
       ctr < median(ctr) OVER (PARTITION BY column_name) AS below_median,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY ctr, category) AS INTEGER) AS rank
FROM g
"""

RECORDS_BY_DAY_SQL = f"""
WITH x AS ({IMPRESSIONS_WITH_TIME_SQL})
SELECT 'event_day' AS dimension, CAST(event_day AS VARCHAR) AS value, count(*) AS records FROM x WHERE event_day IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'time_bucket', time_bucket, count(*) FROM x WHERE time_bucket IS NOT NULL GROUP BY 2
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, avg(click) AS ctr, 25 AS n_columns, 11 AS n_text_columns, 13 AS n_numeric_columns,
       CAST({" + ".join(f'(count(*) - count("{c}"))' for c in _ALL_COLUMNS)} AS BIGINT) AS missing_cells
FROM ad_impressions
"""

TOP_CATEGORIES_SQL = f"""
WITH l AS ({_union("SELECT '{c}' AS column_name, \"{c}\" AS value FROM ad_impressions", TOP_CATEGORY_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS cnt FROM l GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC NULLS LAST) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, CAST(cnt AS BIGINT) AS count FROM r WHERE rk <= 12
"""

TOP_VOLUME_CTR_SQL = f"""
WITH l AS ({_union("SELECT '{c}' AS column_name, \"{c}\" AS value, click FROM ad_impressions", ("site_id", "app_id"))}),
c AS (SELECT column_name, value, count(*) AS volume, CAST(sum(click) AS BIGINT) AS clicks
      FROM l WHERE value IS NOT NULL AND click IS NOT NULL GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY volume DESC, value) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, volume, clicks, clicks / volume AS ctr FROM r WHERE rk <= 10
"""

_INTEGER_COLUMNS = ("click",) + CODED_COLUMNS

NARROW_TYPES_SQL = f"""
WITH m AS ({_union("SELECT '{c}' AS column_name, CAST(min(\"{c}\") AS BIGINT) AS min_value, CAST(max(\"{c}\") AS BIGINT) AS max_value, CASE WHEN '{c}' = 'click' THEN 'tinyint' ELSE 'int' END AS current_type FROM ad_impressions", _INTEGER_COLUMNS)})
SELECT column_name, min_value, max_value,
  CASE WHEN min_value IS NULL THEN current_type
       WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
       WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
       WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrowed_type
FROM m
"""

HEAVY_DEVICES_SQL = """
WITH c AS (SELECT device_id, count(*) AS est_count FROM ad_impressions GROUP BY device_id),
h AS (SELECT * FROM c WHERE est_count >= 0.01 * (SELECT count(*) FROM ad_impressions))
SELECT device_id, CAST(est_count AS BIGINT) AS est_count, est_count / (SELECT count(*) FROM ad_impressions) AS share,
       CAST(row_number() OVER (ORDER BY est_count DESC, device_id) AS INTEGER) AS rank
FROM h
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count("{b}", "{a}") >= 2 AND regr_sxx("{b}", "{a}") > 0 AND regr_syy("{b}", "{a}") > 0
            THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy("{b}", "{a}") / sqrt(regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}"))))'}
       END AS corr
FROM ({IMPRESSIONS_WITH_TIME_SQL}) x"""
    for i, a in enumerate(CORRELATION_COLUMNS)
    for b in CORRELATION_COLUMNS[: i + 1]
)

HISTOGRAM_SQL = f"""
WITH x AS ({IMPRESSIONS_WITH_TIME_SQL}),
l AS ({_union("SELECT '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS v FROM x WHERE \"{c}\" IS NOT NULL", HISTOGRAM_COLUMNS)}),
b0 AS (SELECT column_name, min(v) AS a0, max(v) AS b0 FROM l GROUP BY column_name),
b AS (SELECT column_name, CASE WHEN a0 = b0 THEN a0 - 0.5 ELSE a0 END AS a, CASE WHEN a0 = b0 THEN b0 + 0.5 ELSE b0 END AS b FROM b0),
c AS (SELECT l.column_name, CAST(least(floor(25.0 * (v - a) / (b - a)), 24) AS INTEGER) AS bin, count(*) AS cnt
      FROM l JOIN b USING (column_name) GROUP BY 1, 2),
g AS (SELECT column_name, a, b, CAST(i AS INTEGER) AS bin FROM b, range(25) r(i))
SELECT g.column_name, g.bin, a + g.bin * ((b - a) / 25.0) AS lower, a + (g.bin + 1) * ((b - a) / 25.0) AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


# --- The whole profiling job ----------------------------------------------------

PROFILE_REPORTS = {
    "schema_report": schema_report,
    "missing_values": missing_values,
    "describe": describe,
    "label_distribution": label_distribution,
    "cardinality": cardinality,
    "high_cardinality": high_cardinality,
    "capping_coverage": capping_coverage,
    "histogram": histogram,
    "ctr_by_hour": ctr_by_hour,
    "ctr_by_day_part": ctr_by_day_part,
    "ctr_by_category": ctr_by_category,
    "records_by_day": records_by_day,
    "correlation_matrix": correlation_matrix,
    "dataset_summary": dataset_summary,
    "top_categories": top_categories,
    "top_volume_ctr": top_volume_ctr,
}


def profile_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs every profiling report over the whole table and stores each as Parquet.

    Returns one row per report with the number of rows it wrote.
    """
    from clickscope.plans.preparation import run_name
    from clickscope.sources.storage import job_dir

    out = job_dir(spark, "profile_impressions", run_name(table_dir))
    written = []
    for name, job in PROFILE_REPORTS.items():
        job(spark, table_dir).write.mode("overwrite").parquet(f"{out}/{name}")
        written.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "report string, rows bigint")


_SPARK_TYPES = {c: ("tinyint" if c == "click" else "timestamp_ntz" if c == "received_at"
                    else "int" if c in CODED_COLUMNS else "string") for c in _ALL_COLUMNS}

SCHEMA_REPORT_SQL = f"""
WITH m AS ({_union("SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS miss, count(*) AS n, count(DISTINCT \"{c}\") AS d FROM ad_impressions", _ALL_COLUMNS)}),
t AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _SPARK_TYPES.items())}) v(column_name, dtype)),
r AS (SELECT m.column_name, t.dtype, CAST(miss AS BIGINT) AS missing_values,
             CASE WHEN n > 0 THEN round_even(miss / n, 4) ELSE 0.0 END AS missing_rate, CAST(d AS BIGINT) AS n_unique
      FROM m JOIN t USING (column_name))
SELECT *, CAST(row_number() OVER (ORDER BY missing_rate DESC, n_unique DESC, column_name) AS INTEGER) AS rank FROM r
"""

_INTS = ("click",) + CODED_COLUMNS
_TEXTS = tuple(c for c in _ALL_COLUMNS if _SPARK_TYPES[c] == "string")

DESCRIBE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS min, quantile_cont("{c}", 0.25) AS p25, quantile_cont("{c}", 0.5) AS p50,
       quantile_cont("{c}", 0.75) AS p75, CAST(max("{c}") AS DOUBLE) AS max,
       CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM ad_impressions""" for c in _INTS]
    + [f"""SELECT '{c}', count("{c}"), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count("{c}") > 0 THEN count(DISTINCT "{c}") END,
       (SELECT v FROM (SELECT "{c}" AS v, count(*) AS k FROM ad_impressions WHERE "{c}" IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1),
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ad_impressions WHERE "{c}" IS NOT NULL GROUP BY "{c}"))
FROM ad_impressions""" for c in _TEXTS]
    + ["""SELECT 'received_at', count(received_at), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count(received_at) > 0 THEN count(DISTINCT received_at) END, NULL, NULL FROM ad_impressions"""]
)

CAPPING_COVERAGE_SQL = f"""
WITH l AS ({_union("SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM ad_impressions", MODEL_CATEGORICALS)}),
c AS (SELECT column_name, value, count(*) AS cnt FROM l GROUP BY column_name, value),
k AS (SELECT column_name, value FROM (SELECT column_name, value,
        row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM c WHERE value IS NOT NULL) WHERE rk <= 100),
f AS (SELECT c.*, k.value IS NOT NULL AS kept FROM c LEFT JOIN k ON c.column_name = k.column_name AND c.value = k.value)
SELECT column_name, CAST(count(value) AS BIGINT) AS n_unique,
       CAST(count(*) FILTER (WHERE kept AND value <> 'OTHER')
            + CASE WHEN sum(CASE WHEN NOT kept OR value = 'OTHER' THEN cnt ELSE 0 END) > 0 THEN 1 ELSE 0 END AS BIGINT) AS n_unique_capped,
       CAST(sum(CASE WHEN NOT kept OR value = 'OTHER' THEN cnt ELSE 0 END) AS BIGINT) AS other_rows,
       sum(CASE WHEN NOT kept OR value = 'OTHER' THEN cnt ELSE 0 END) / sum(cnt) AS other_share
FROM f GROUP BY column_name
"""
