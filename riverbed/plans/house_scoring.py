"""The price model at work: scoring listings as they arrive, and measuring how
well a model retrained every day would have estimated the next day's sales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.time import time_bucket
from riverbed.operators.ml import fit_from_moments, linear_prediction
from riverbed.plans.houses import FEATURES, house_sales_archive, saved_price_model
from riverbed.session import work_path
from riverbed.sources.envelope import table_glob
from riverbed.streaming.run import file_sink

LISTING_FIELDS = ("id bigint, price double, bedrooms int, bathrooms double, sqft_living int, sqft_lot int, "
                  "floors double, waterfront int, view int, yr_built int")


def start_listing_scores(spark: SparkSession, listings: str, model, out: str, checkpoint: str,
                         trigger: str | None = "available_now") -> StreamingQuery:
    """Score listings without a price from Parquet files arriving at ``listings``.

    The scored rows are appended to ``out``; a restart from ``checkpoint``
    neither loses nor repeats one. The model is loaded once and never refitted."""
    arriving = spark.readStream.schema(LISTING_FIELDS).parquet(listings).where("price is null")
    scored = arriving.select("id", *FEATURES, linear_prediction(model, FEATURES).alias("predicted_price"))
    return file_sink(scored, out, checkpoint, trigger=trigger)


def house_price_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on sale, read as a stream and scored by the saved model."""
    run = work_path(spark, "listing-scores")
    query = start_listing_scores(spark, table_glob(data_dir, "house_listings"), saved_price_model(spark, data_dir),
                                 f"{run}/scores", f"{run}/checkpoint")
    query.awaitTermination()
    fields = LISTING_FIELDS.replace("price double, ", "") + ", predicted_price double"
    return spark.read.schema(fields).parquet(f"{run}/scores")


def daily_backtest(sales: DataFrame) -> DataFrame:
    """How well a fit on everything before a day estimates that day's sales.

    ``sales`` has ``day`` (null for sales before the first day), ``price`` and the
    features. The sales are summed into one small matrix of products per day;
    running totals of those give every day's fit without reading a sale twice."""
    columns = [*FEATURES, "price"]
    usable = sales.select("day", *[F.col(c).cast("double").alias(c) for c in columns]).dropna(subset=columns)
    # Sums of squares lose digits when values lie far from zero, so all are taken from a common centre.
    centre = usable.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first()
    usable = usable.select("day", *[(F.col(c) - F.lit(centre[c])).alias(c) for c in columns])
    terms = [F.lit(1.0), *[F.col(c) for c in columns]]
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs]
    limits = [f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("min", F.min), ("max", F.max))]
    daily = usable.groupBy("day").agg(F.count("*").alias("test_rows"), *sums, *limits)
    # One row per day: their number grows with time, not with the sales.
    before = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select(
        "day", "test_rows", F.coalesce(F.sum("test_rows").over(before), F.lit(0)).alias("train_rows"),
        F.array(*[F.sum(f"s{i}_{j}").over(before) for i, j in pairs]).alias("products"),
        F.array(*[F.min(f"min_{c}").over(before) < F.max(f"max_{c}").over(before) for c in FEATURES]).alias("varies"),
    ).where("day is not null")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = []
            for products, varies, n in zip(batch["products"], batch["varies"], batch["train_rows"]):
                matrix = np.zeros((size, size))
                if n:
                    for (i, j), value in zip(pairs, products):
                        matrix[i, j] = matrix[j, i] = value
                fits.append(fit_from_moments(matrix, np.asarray(varies, bool)) if n else None)
            yield batch[["day", "train_rows"]].assign(fit=fits)

    fits = known.select("day", "train_rows", "products", "varies").mapInPandas(fitted, "day date, train_rows bigint, fit array<double>")
    estimate = sum((F.col("fit")[i + 1] * F.col(c) for i, c in enumerate(FEATURES)), F.col("fit")[0])
    error = F.col("price") - estimate
    measured = usable.join(fits, "day").groupBy("day", "train_rows").agg(
        F.count("*").alias("test_rows"), F.sum(error * error).alias("squared"), F.avg(F.abs(error)).alias("mean_abs_error"),
        (F.var_pop("price") * F.count("*")).alias("deviation"), (F.min("price") < F.max("price")).alias("differ"))
    r2 = F.when(F.col("differ"), 1 - F.col("squared") / F.col("deviation"))
    return measured.select("day", "train_rows", "test_rows", r2.alias("r2"), "mean_abs_error")


def day_of(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(time_bucket(ts, 86_400).cast("int"))


def house_price_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a price model retrained each day, on the sales of that day."""
    archive = house_sales_archive(spark, data_dir)
    return daily_backtest(archive.withColumn("day", day_of("sale_hour")))
