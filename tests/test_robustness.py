"""Cases that used to lose rows or values: remote-style landing folders, packed scores, null codes, odd CSV text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.operators.encoding import cross_fitted_target_encoding
from clickscope.operators.evaluation import approx_roc_auc, roc_auc
from clickscope.sources.csv import read_csv, write_csv
from clickscope.streaming.common import landing_stream, read_batches, run_until_done, write_batch


@pytest.mark.parametrize("files", [1, 3])
def test_landing_folders_are_found_by_their_own_file_system(spark, tmp_path, files):
    folder = f"file://{tmp_path}"
    rows = spark.range(20).repartition(files)
    rows.write.parquet(f"{folder}/events.parquet")
    run_until_done(landing_stream(spark, folder, "events", rows.schema), lambda df, n: write_batch(df, f"{folder}/out", n),
                   f"{folder}/checkpoint", f"landing{files}")
    assert read_batches(spark, f"{folder}/out").count() == 20
    assert read_batches(spark, f"{folder}/missing") is None
    with pytest.raises(FileNotFoundError):
        landing_stream(spark, folder, "missing", rows.schema)


def test_approximate_auc_of_packed_scores(spark):
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 20_000)
    score = 0.17 + 1e-7 * (y + rng.normal(0, 1.2, 20_000))
    rows = [("packed", int(a), float(b)) for a, b in zip(y, score)] + [("flat", int(a), 0.17) for a in y[:100]]
    pred = spark.createDataFrame(rows, "run_id string, y_true int, y_score double")
    exact = {r["run_id"]: r["roc_auc"] for r in roc_auc(pred, ["run_id"]).collect()}
    near = {r["run_id"]: r["roc_auc"] for r in approx_roc_auc(pred, ["run_id"]).collect()}
    assert near["flat"] == 0.5 and exact["packed"] > 0.7
    assert abs(near["packed"] - exact["packed"]) < 0.005


def test_null_is_a_value_of_its_own(spark):
    rows = [(str(k), k % 2 if k % 4 < 2 else 1, None if k % 4 < 2 else "a") for k in range(200)]
    df = spark.createDataFrame(rows, "id string, click int, code string")
    got = cross_fitted_target_encoding(df, ["code"], F.lit(True), F.col("id").cast("int") % 5)
    rates = {r["code"]: r["rate"] for r in got.groupBy("code").agg(F.avg("encoded_code").alias("rate")).collect()}
    assert rates[None] == pytest.approx(0.5, abs=0.05) and rates["a"] == pytest.approx(1, abs=0.05)


def test_csv_text_that_looks_like_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "", None, "\\", "a,\"b\"\n c ", " x"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    write_csv(df, str(tmp_path / "one"))
    assert dict(read_csv(spark, str(tmp_path / "one"), df.schema).collect()) == dict(enumerate(texts))


def test_csv_files_with_other_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k,t\n1,x\n")
    (tmp_path / "b.csv").write_text("t,k\nx,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), spark.createDataFrame([], "k int, t string").schema).collect()


def test_rows_of_one_compressed_file_are_spread(spark, tmp_path):
    df = spark.range(1000).selectExpr("cast(id as int) k", "cast(id as string) t")
    write_csv(df.coalesce(1), str(tmp_path / "one"))
    spread = read_csv(spark, str(tmp_path / "one"), df.schema, partitions=6)
    assert spread.select(F.spark_partition_id()).distinct().count() == 6
    assert sorted(spread.collect()) == sorted(df.collect())
