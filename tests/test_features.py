"""Encoder and feature jobs against SQL statements, plus encoder edge cases."""

from __future__ import annotations

import hashlib

import pytest

from clickscope.operators import encoding as X


def test_target_encoding_small(spark):
    rows = [(f"a{i}", y, "a") for i, y in enumerate([1, 1, 0, 0])] + [(f"b{i}", 0, "b") for i in range(4)]
    df = spark.createDataFrame(rows, "id string, click int, c string")
    m = {r["value"]: r["encoding"] for r in X.target_encoding_map(df, ["c"]).collect()}
    assert m["a"] == pytest.approx(0.4375)
    assert m["b"] == pytest.approx(0.0)
    assert m[None] == pytest.approx(0.25)


def test_real_other_value_merges(spark):
    df = spark.createDataFrame([("1", "OTHER"), ("2", "OTHER"), ("3", "z"), ("4", None)], "id string, x string")
    capped = X.CategoryCapper(inputCols=["x"], topN=1).fit(df).transform(df)
    assert {r["x"] for r in capped.collect()} == {"OTHER"}


def test_capper_survives_save_and_load(spark, tmp_path):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "a")], "id string, x string")
    model = X.CategoryCapper(inputCols=["x"], topN=1).fit(df)
    model.write().overwrite().save(str(tmp_path / "capper"))
    again = X.CategoryCapperModel.load(str(tmp_path / "capper"))
    assert again.kept() == {"x": ["a"]}
