"""Queries whose result no SQL statement states, checked against brute-force
computations in pandas and numpy on the same tables."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd

from riverbed.plans import houses, site
from tests.conftest import scale_dir


def _sales_frame() -> pd.DataFrame:
    df = pd.read_parquet(scale_dir() + "/house_sales.parquet")
    df = df[df.topic == "houses"].drop_duplicates(["topic", "partition", "offset"])

    def field(v, name, kind):
        try:
            o = json.loads(v.decode("utf-8"))
        except Exception:
            return None
        x = o.get(name) if isinstance(o, dict) else None
        if kind is int:
            return x if isinstance(x, int) and not isinstance(x, bool) else None
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    df["price"] = [field(v, "price", float) if v is not None else None for v in df.value]
    df["yr"] = [field(v, "yr_built", int) if v is not None else None for v in df.value]
    df["us"] = df.timestamp.dt.as_unit("us").astype("int64")
    return df


def test_late_window_revisions_brute_force(spark):
    lateness_us = 600 * 1_000_000
    df = _sales_frame().sort_values(["partition", "offset"])
    keep, late = [], []
    for _, g in df.groupby("partition"):
        seen = None
        for us in g.us:
            k = seen is None or us >= seen - lateness_us
            end = (us // 120_000_000) * 120_000_000 + 120_000_000
            keep.append(k)
            late.append(k and seen is not None and end <= seen)
            seen = us if seen is None else max(seen, us)
    df = df.sort_values(["partition", "offset"]).assign(keep=keep, late=late)
    kept = df[df.keep].copy()
    kept["decade"] = kept.yr.map(lambda y: None if y is None or pd.isna(y) else int(y) // 10 * 10)
    kept["ws"] = kept.us // 120_000_000 * 120_000
    want = {}
    for (dec, ws), g in kept.groupby(["decade", "ws"], dropna=False):
        prices = g.price.dropna()
        n = len(prices)
        want[(None if pd.isna(dec) else int(dec), int(ws))] = (
            n, (prices.sum() / n) if n else None, int(g.late.sum()))
    got = {(r.decade_built, r.window_start): (r.num_houses, r.avg_price, r.late_records)
           for r in houses.house_late_window_revisions(spark, scale_dir()).collect()}
    assert set(got) == set(want)
    for k, (n, avg, lt) in want.items():
        assert got[k][0] == n and got[k][2] == lt
        assert (avg is None and got[k][1] is None) or abs(got[k][1] - avg) <= 1e-6 * abs(avg)


def test_train_r2_close_to_exact_fit(spark, tmp_path):
    report = {r.part: r for r in houses.house_price_train(spark, scale_dir(),
                                                          str(tmp_path / "m")).collect()}
    rows = houses.training_rows(houses.house_sales_archive(spark, scale_dir())).toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[f].astype(float) for f in houses.FEATURES])
    y = rows.price.to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for part in ("train", "test"):
        m = (rows.part == part).to_numpy()
        resid = y[m] - x[m] @ beta
        exact = 1 - (resid ** 2).sum() / ((y[m] - y[m].mean()) ** 2).sum()
        assert abs(report[part].r2 - exact) <= 0.03
        assert report[part].rows == int(m.sum())
    assert report["test"].r2 >= 0.5


def test_first_views_are_views(spark):
    first = {r.pageid for r in site.pageview_first_n(spark, scale_dir()).collect()}
    views = {r.pageid for r in site.pageview_decode(spark, scale_dir()).collect()}
    assert len(first) >= 1 and first <= views
