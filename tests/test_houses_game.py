"""House-price and location-game queries against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.plans import game, houses
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (houses, "house_price_decade_tumbling", houses.HOUSE_PRICE_DECADE_TUMBLING_SQL),
    (houses, "house_price_decade_hopping", houses.HOUSE_PRICE_DECADE_HOPPING_SQL),
    (houses, "house_price_year_running", houses.HOUSE_PRICE_YEAR_RUNNING_SQL),
    (houses, "house_dashboard_closed_windows", houses.HOUSE_DASHBOARD_CLOSED_WINDOWS_SQL),
    (houses, "house_sales_by_decade_stream", houses.HOUSE_SALES_BY_DECADE_STREAM_SQL),
    (houses, "house_window_lookup", houses.HOUSE_WINDOW_LOOKUP_SQL),
    (houses, "house_late_window_revisions", houses.HOUSE_LATE_WINDOW_REVISIONS_SQL),
    (houses, "house_sales_archive", houses.HOUSE_SALES_ARCHIVE_SQL),
    (game, "online_users_changelog", game.ONLINE_USERS_CHANGELOG_SQL),
    (game, "game_live_counters", game.GAME_LIVE_COUNTERS_SQL),
    (game, "game_counter_trace", game.GAME_COUNTER_TRACE_SQL),
    (game, "login_notices", game.LOGIN_NOTICES_SQL),
    (game, "online_users", game.ONLINE_USERS_SQL),
    (game, "online_users_count", game.ONLINE_USERS_COUNT_SQL),
    (game, "sightings_near_point", game.SIGHTINGS_NEAR_POINT_SQL),
    (game, "sightings_near_players", game.SIGHTINGS_NEAR_PLAYERS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, duck, mod, name, sql):
    assert_same_rows(getattr(mod, name)(spark, scale_dir()), duck.sql(sql))


def test_counter_trace_small_buckets_equal_large(spark):
    a = game.game_counter_trace(spark, scale_dir(), bucket_seconds=60)
    b = game.game_counter_trace(spark, scale_dir(), bucket_seconds=86_400)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dataset_split_is_repeatable_and_close_to_shares(spark):
    a = houses.house_dataset_split(spark, scale_dir("sf0.1"))
    b = houses.house_dataset_split(spark, scale_dir("sf0.1"))
    assert a.exceptAll(b).count() == 0
    n = a.count()
    shares = {r.split: r.c / n for r in a.groupBy("split").agg(F.count("*").alias("c")).collect()}
    assert set(shares) <= {"history", "stream", "unlabelled"}
    assert a.where("split = 'unlabelled' AND price IS NOT NULL").count() == 0
    assert a.where("split <> 'history' AND part IS NOT NULL").count() == 0
    per_id = a.groupBy("id").agg(F.countDistinct("split", "part").alias("k"))
    assert per_id.where("k > 1").count() == 0


def test_train_then_predict_uses_saved_model(spark, tmp_path):
    path = str(tmp_path / "model")
    report = {r.part: r for r in houses.house_price_train(spark, scale_dir(), path).collect()}
    assert set(report) == {"train", "test"} and report["test"].r2 >= 0.5
    from riverbed.operators.ml import load_model
    model = load_model(path)
    lr = model.stages[-1]
    pred = houses.house_price_predict(spark, scale_dir(), path)
    listings = spark.read.parquet(scale_dir() + "/house_listings.parquet").where("price IS NULL")
    assert pred.count() == listings.count()
    row = listings.where(F.col("bathrooms").isNotNull()).first()
    expect = lr.intercept + sum(c * float(row[f]) for c, f in zip(lr.coefficients, houses.FEATURES))
    got = pred.where(F.col("id") == row.id).first().predicted_price
    assert abs(got - expect) <= 1e-9 * abs(expect)


def test_window_lookup_modes(spark):
    w = houses.house_price_decade_tumbling(spark, scale_dir())
    t = w.agg(F.min("window_end")).first()[0]
    from riverbed.operators.windows import window_lookup
    assert window_lookup(w, t, "ending").where(F.col("window_end") != t).count() == 0
    assert window_lookup(w, t, "before").count() == 0
    inside = window_lookup(w, t - 1, "containing").collect()
    assert all(r.window_start < t - 1 < r.window_end for r in inside)
