"""Scores of arriving listings equal the batch predictions; the daily backtest equals a fit per day."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.plans import house_scoring, houses
from riverbed.operators.ml import fit_sums, product_sums
from riverbed.sources.envelope import stream_feed
from tests.conftest import scale_dir
from tests.test_streaming import publish, split_table


def test_stream_scores_equal_predictions(spark):
    scored = house_scoring.house_price_scored_stream(spark, scale_dir())
    wanted = houses.house_price_predict(spark, scale_dir())
    assert scored.count() == wanted.count() > 0
    assert scored.select("id", "predicted_price").exceptAll(wanted).count() == 0


def test_scoring_resumes_without_repeats(spark, tmp_path):
    model = houses.saved_price_model(spark, scale_dir())
    listings = spark.read.parquet(scale_dir() + "/house_listings.parquet").where("price is null")
    for part in (0, 1):
        listings.where(f"id % 2 = {part}").write.mode("append").parquet(str(tmp_path / "in"))
        house_scoring.start_listing_scores(spark, str(tmp_path / "in"), model, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == listings.where("id is not null").count()


def test_backtest_equals_a_fit_per_day(spark):
    rows = (houses.house_sales_archive(spark, scale_dir()).selectExpr("to_date(sale_hour) day", *houses.FEATURES, "price")
            .dropna(subset=[*houses.FEATURES, "price"]).toPandas())
    found = house_scoring.house_price_daily_backtest(spark, scale_dir()).orderBy("day").collect()
    assert [r.day for r in found] == sorted(rows["day"].dropna().unique())
    for r in found:
        known, new = rows[rows["day"].isna() | (rows["day"] < r.day)], rows[rows["day"] == r.day]
        assert (r.train_rows, r.test_rows) == (len(known), len(new))
        design = lambda part: np.column_stack([np.ones(len(part)), part[houses.FEATURES].astype(float)])
        fit = np.linalg.lstsq(design(known), known["price"].astype(float), rcond=None)[0]
        error = new["price"] - design(new) @ fit
        assert r.mean_abs_error == pytest.approx(error.abs().mean(), rel=1e-6)
        if len(new) > 1:
            assert r.r2 == pytest.approx(1 - (error**2).sum() / ((new["price"] - new["price"].mean())**2).sum(), rel=1e-5)


def test_backtest_without_earlier_sales(spark):
    day = "date'2024-01-01'"
    sales = spark.range(3).selectExpr(f"{day} day", *[f"id {c}" for c in houses.FEATURES], "5.0 price")
    (row,) = house_scoring.daily_backtest(sales).collect()
    assert (row.train_rows, row.test_rows, row.r2, row.mean_abs_error) == (0, 3, None, None)


def test_days_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = spark.range(1).select(F.timestamp_micros(F.lit(1_780_272_000_000_000)).alias("t")).select(house_scoring.day_of("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(days[0]) == "2026-06-01"


def test_sums_of_a_stream_give_the_trained_model(spark, tmp_path):
    trained = houses.saved_price_model(spark, scale_dir()).stages[-1]
    wanted = dict(zip(["intercept", *houses.FEATURES], [trained.intercept, *trained.coefficients.toArray()]))
    seed = houses.seed_history(spark.read.parquet(scale_dir() + "/house_listings.parquet"))
    sums, checkpoint = str(tmp_path / "sums"), str(tmp_path / "ckpt")
    folder, files = split_table("house_sales", 4)
    for part in (files[:2], files[2:]):
        publish(part, folder)
        sales = houses.sales_records_from(stream_feed(spark, folder, "houses", 1))
        houses.start_price_sums(spark, sales, seed, sums, checkpoint).awaitTermination()
    assert houses.price_coefficients(spark, sums) == pytest.approx(wanted, rel=1e-6)
    spark.read.parquet(sums).where("batch_id = 1").write.parquet(str(tmp_path / "again"))
    spark.read.parquet(str(tmp_path / "again")).write.mode("append").parquet(sums)  # as after a failure
    assert houses.price_coefficients(spark, sums) == pytest.approx(wanted, rel=1e-6)
    listed = {r.feature: r.coefficient for r in houses.house_price_coefficients(spark, scale_dir()).collect()}
    assert listed == pytest.approx(wanted, rel=1e-6)


def test_sums_without_rows_or_spread(spark):
    rows = spark.range(9).selectExpr("id % 3 part", "0.1 same", "id * 1.0 x", "id * 2.0 + 1e9 y")
    assert fit_sums(product_sums(rows.limit(0), "y", ["same", "x"], "part"), ["same", "x"]) is None
    assert fit_sums(product_sums(rows, "y", ["same", "x"], "part"), ["same", "x"]) == pytest.approx({"intercept": 1e9, "same": 0, "x": 2})
