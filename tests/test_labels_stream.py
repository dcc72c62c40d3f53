"""The stream that labels requests against a batch join, with stops, copies, late clicks and either side first."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from clickscope.schema import IMPRESSION_COLUMNS, REQUEST_SCHEMA
from clickscope.streaming import labels

START = dt.datetime(2026, 3, 12)
HOURS = dt.timedelta(hours=1)


def landing(rng, n):
    """Made-up requests over ten days and clicks around them, both in landing order."""
    requests = [(f"{k:04d}", START + float(rng.uniform(0, 240)) * HOURS) for k in range(n)]
    clicks = []
    for name, at in requests:
        for gap in rng.choice([-90, -72, -71, 0.1, 5, 72, 72.01, 100], rng.integers(0, 3)):
            clicks.append((name, START, at + float(gap) * HOURS))
    clicks = [(name, START + k * HOURS, at) for k, (name, _, at) in enumerate(clicks)]
    clicks += [("nobody", START, START + 30 * HOURS), ("0001 ", START, START + 40 * HOURS)] + clicks[:5]
    return sorted(requests + requests[:6], key=lambda r: r[1]), sorted(clicks, key=lambda c: c[2])


def write(spark, folder, requests, clicks):
    wide = [tuple({"id": i, "received_at": at, "C1": 7, "hour": "bad", "site_id": " A\\"}.get(c) for c in REQUEST_SCHEMA.names)
            for i, at in requests]
    spark.createDataFrame(wide, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/ad_requests.parquet")
    spark.createDataFrame(clicks, labels.CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/request_clicks.parquet")


def batch_join(requests, clicks):
    clicked = {i for i, at in requests for j, _, c in clicks if i == j and abs(c - at) <= 72 * HOURS}
    times = {}
    for i, at in requests:
        times.setdefault(i, []).append(at)
    alone = {(j, t) for j, t, c in clicks if not any(abs(c - at) <= 72 * HOURS for at in times.get(j, []))}
    return {(i, int(i in clicked)) for i, _ in requests}, alone


@pytest.mark.parametrize("lead", [0, 3, -3])
def test_labels_equal_a_batch_join_after_each_stop(spark, tmp_path, lead):
    """Files land one by one, one side up to three files ahead; the stream stops after each."""
    requests, clicks = landing(np.random.default_rng(lead + 5), 60)
    parts = 5
    cut = lambda rows, k: rows[len(rows) * k // parts:len(rows) * (k + 1) // parts] if 0 <= k < parts else []
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    written = {}
    for turn in range(parts + abs(lead)):
        write(spark, folder, cut(requests, turn + min(lead, 0)), cut(clicks, turn - max(lead, 0)))
        labelled, alone = labels.label_stream(spark, folder, out)
        final = {r["id"]: r["click"] for r in spark.read.parquet(f"{out}/labelled").collect()}
        assert written.items() <= final.items()
        written = final
    rows = labelled.collect()
    want, unmatched = batch_join(requests, clicks)
    assert labelled.columns == list(IMPRESSION_COLUMNS)
    assert len(rows) == len(want) and {(r["id"], r["click"]) for r in rows} == want
    assert all((r["C1"], r["hour"], r["site_id"]) == (7, "bad", " A\\") for r in rows)
    assert {tuple(r) for r in alone.collect()} == unmatched
    # Most rows are no longer kept: nothing can match them.
    assert len(written) > len(want) * 0.5
    again, _ = labels.label_stream(spark, folder, out)
    assert {(r["id"], r["click"]) for r in again.collect()} == want


def test_whole_tables(spark, sf0001):
    got = {r["id"]: r["click"] for r in labels.stream_label_requests(spark, sf0001).collect()}
    read = lambda t: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(
        *(["id", "received_at"] if t == "ad_requests" else ["id", "clicked_at", "received_at"])).collect()]
    clicks = {}
    for c in read("request_clicks"):
        clicks.setdefault(c[0], []).append(c)
    want = {i: int(any(abs(c[2] - at) <= 72 * HOURS for c in clicks.get(i, []))) for i, at in read("ad_requests")}
    assert got == want and 0 < sum(got.values()) < len(got)
