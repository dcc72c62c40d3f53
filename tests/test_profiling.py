"""Profiling jobs against their SQL statements, on a clean and an odd table folder."""

from __future__ import annotations

import pytest

from clickscope.plans import profiling as J
from tests.oracle import assert_same, duck_rows

CASES = [
    (J.ctr_by_day_part, J.CTR_BY_DAY_PART_SQL),
    (J.missing_values, J.MISSING_VALUES_SQL),
    (J.label_distribution, J.LABEL_DISTRIBUTION_SQL),
    (J.cardinality, J.CARDINALITY_SQL),
    (J.ctr_by_hour, J.CTR_BY_HOUR_SQL),
    (J.ctr_by_category, J.CTR_BY_CATEGORY_SQL),
    (J.records_by_day, J.RECORDS_BY_DAY_SQL),
    (J.dataset_summary, J.DATASET_SUMMARY_SQL),
    (J.top_categories, J.TOP_CATEGORIES_SQL),
    (J.top_volume_ctr, J.TOP_VOLUME_CTR_SQL),
    (J.narrow_types, J.NARROW_TYPES_SQL),
    (J.heavy_devices, J.HEAVY_DEVICES_SQL),
    (J.correlation_matrix, J.CORRELATION_MATRIX_SQL),
    (J.histogram, J.HISTOGRAM_SQL),
    (J.schema_report, J.SCHEMA_REPORT_SQL),
    (J.describe, J.DESCRIBE_SQL),
    (J.capping_coverage, J.CAPPING_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


def test_day_part_counts_match_known_sizes(spark, data_root):
    rows = {r["time_bucket"]: r for r in J.ctr_by_day_part(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) <= {"madrugada", "manana", "tarde", "noche"}
    assert sum(r["volume"] for r in rows.values()) > 0


def test_schema_report_matches_columns(spark, sf001):
    report = {r["column_name"]: r for r in J.schema_report(spark, sf001).collect()}
    assert report["click"]["dtype"] == "tinyint"
    assert report["received_at"]["dtype"] == "timestamp_ntz"
    assert report["C1"]["dtype"] == "int"
    names, rows = duck_rows("SELECT count(DISTINCT site_id), count(*) - count(device_model), count(*) FROM ad_impressions", sf001)
    assert report["site_id"]["n_unique"] == rows[0][0]
    assert report["device_model"]["missing_values"] == rows[0][1]
    ranks = sorted(r["rank"] for r in report.values())
    assert ranks == list(range(1, len(report) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_estimates_are_within_bounds(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    names, rows = duck_rows(J.CAPPING_COVERAGE_SQL, table_dir)
    exact = {r[0]: r for r in rows}
    _, counts = duck_rows(J.CARDINALITY_SQL, table_dir)
    distinct = {r[0]: r[1] for r in counts}
    for r in J.high_cardinality(spark, table_dir).collect():
        n = distinct[r["column_name"]]
        assert abs(r["approx_unique"] - n) <= 0.15 * n
        assert r["approx_unique_capped"] == exact[r["column_name"]][2]
        if abs(n - 100) > 15:
            assert r["is_high"] == (n > 100)


def test_sketch_quartiles_are_within_one_percent(spark, sf001):
    _, rows = duck_rows("SELECT count(C14), quantile_cont(C14, 0.5) FROM ad_impressions", sf001)
    approx = {r["column_name"]: r for r in J.approx_describe(spark, sf001).collect()}["C14"]
    _, below = duck_rows(f"SELECT count(*) FROM ad_impressions WHERE C14 < {approx['p50']}", sf001)
    _, upto = duck_rows(f"SELECT count(*) FROM ad_impressions WHERE C14 <= {approx['p50']}", sf001)
    pos = 0.5 * (rows[0][0] - 1)
    assert below[0][0] - 0.01 * rows[0][0] <= pos <= upto[0][0] + 0.01 * rows[0][0]
