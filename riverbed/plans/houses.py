"""House sales: decade price windows, a dashboard of closed windows, late
revisions, the sales archive, and the price regression trained on it.

Sales arrive on topic ``houses`` as JSON with the sale price, the house id and
its features; ``house_listings`` holds houses sold earlier (with a price) and
houses on sale (price null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.format import format_summary
from riverbed.functions.payload import is_json_object, with_json_fields
from riverbed.functions.time import decade, truncate_seconds
from riverbed.operators.aggregates import running_average
from riverbed.operators.ml import (fit_sums, hash_percent, linear_prediction, load_model,
                                   product_sums, r2_by_group, save_model, split_dataset, train_regression)
from riverbed.operators.windows import (closed_windows, late_tolerant_records, window_average,
                                        window_lookup)
from riverbed.session import checkpoint_root, path_exists, work_path
from riverbed.sources.envelope import read_feed, read_table, records_once
from riverbed.sources.merged_archive import live_files, merge_closed_hours, read_archive
from riverbed.streaming.run import foreach_batch

PRICE_FIELDS = "price double, yr_built bigint"
SALE_FIELDS = ("id bigint, price double, bedrooms int, bathrooms double, sqft_living int, "
               "sqft_lot int, floors double, waterfront int, view int, yr_built int")
FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
            "yr_built"]
LISTING_COLUMNS = ["id", "price"] + FEATURES
WINDOW_COLUMNS = ["decade_built", "window_start", "window_end", "avg_price", "num_houses"]


def _sales(spark, data_dir):
    return read_feed(spark, data_dir, "house_sales", "houses")


def priced_sales_from(feed: DataFrame) -> DataFrame:
    """One row per sale record: price, construction decade and event time."""
    rows = with_json_fields(feed, PRICE_FIELDS, ["topic", "partition", "offset", "timestamp"])
    return records_once(rows.withColumn("decade_built", decade("yr_built")))


def decade_windows_from(feed: DataFrame, size: str = "120 seconds", slide: str | None = None,
                        watermark: str | None = None) -> DataFrame:
    """Mean price and priced-sale count per decade and event-time window."""
    sales = priced_sales_from(feed)
    return window_average(sales, "timestamp", size, "decade_built", "price", slide,
                          watermark).select(*WINDOW_COLUMNS)


def house_price_decade_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale price and sales per decade built, in 120-second windows."""
    return decade_windows_from(_sales(spark, data_dir))


def house_price_decade_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the tumbling report, over 300-second windows starting every 60 s."""
    return decade_windows_from(_sales(spark, data_dir), "300 seconds", "60 seconds")


def house_price_year_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean price and count per year built, over all sales."""
    sales = priced_sales_from(_sales(spark, data_dir))
    return running_average(sales, ["yr_built"], "price").select(
        "yr_built", "avg_price", "num_houses")


def house_dashboard_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of every closed 120-second decade window.

    A window is closed once its end is at or before the latest event time of
    all records (a later window has begun); the newest window is withheld."""
    feed = _sales(spark, data_dir)
    latest = feed.select(F.max(F.unix_millis("timestamp"))).scalar()
    closed = closed_windows(decade_windows_from(feed), latest)
    return closed.select("window_start", "window_end", "decade_built", "num_houses", "avg_price",
                         format_summary("decade_built", "num_houses", "avg_price").alias("line"))


def house_window_lookup(spark: SparkSession, data_dir: str, at_ms: int | None = None,
                        mode: str = "containing") -> DataFrame:
    """Decade windows containing, ending at or ending before an instant.

    The instant defaults to the latest sale time, so ``containing`` shows the
    windows still open at the end of the feed."""
    feed = _sales(spark, data_dir)
    windows = decade_windows_from(feed)
    if at_ms is None:
        t = feed.select(F.max(F.unix_millis("timestamp"))).scalar()
        return _lookup_column(windows, t, mode)
    return window_lookup(windows, at_ms, mode)


def _lookup_column(windows: DataFrame, t, mode: str) -> DataFrame:
    if mode == "containing":
        return windows.where((F.col("window_start") < t) & (t < F.col("window_end")))
    if mode == "ending":
        return windows.where(F.col("window_end") == t)
    return windows.where(F.col("window_end") < t)


def house_late_window_revisions(spark: SparkSession, data_dir: str,
                                lateness_seconds: int = 600) -> DataFrame:
    """Decade window averages kept current under an allowed lateness.

    Records arrive in offset order per topic partition. A record older than
    the newest earlier event time of its partition minus the lateness is
    dropped, as a watermark would drop it; the others revise their window.
    ``late_records`` counts kept records that arrived after a later window of
    their partition had begun, i.e. the revisions of already reported windows.
    On a stream the same behaviour is a watermark with update mode
    (:func:`decade_windows_from` with ``watermark``)."""
    sales = priced_sales_from(_sales(spark, data_dir))
    kept = late_tolerant_records(sales, "timestamp", lateness_seconds)
    size_us = 120 * 1_000_000
    window_end_us = F.unix_micros(truncate_seconds("timestamp", 120)) + F.lit(size_us)
    kept = kept.withColumn("_late", F.coalesce(window_end_us <= F.col("_max_before"), F.lit(False)))
    out = (kept.groupBy(F.window("timestamp", "120 seconds").alias("_w"), "decade_built")
               .agg(F.sum("price").alias("_sum"), F.count("price").alias("num_houses"),
                    F.sum(F.col("_late").cast("bigint")).alias("late_records")))
    return out.select("decade_built",
                      F.unix_millis(F.col("_w.start")).alias("window_start"),
                      F.unix_millis(F.col("_w.end")).alias("window_end"),
                      F.try_divide(F.col("_sum"), F.col("num_houses")).alias("avg_price"),
                      "num_houses", F.col("late_records").cast("bigint"))


def house_sales_by_decade_from(feed: DataFrame) -> DataFrame:
    """Sale price and decade of every record whose value is a JSON object."""
    rows = with_json_fields(feed.where(is_json_object("value")), PRICE_FIELDS,
                            ["topic", "partition", "offset", F.col("timestamp").alias("event_time")])
    rows = rows.withColumn("decade_built", decade("yr_built"))
    return records_once(rows, event_time="event_time").select(
        "partition", "offset", "price", "decade_built", "event_time")


def house_sales_by_decade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived stream of sale prices with their construction decade."""
    return house_sales_by_decade_from(_sales(spark, data_dir))


ARCHIVE_COLUMNS = ["source", "sale_hour"] + LISTING_COLUMNS


def sales_records_from(feed: DataFrame) -> DataFrame:
    """Decoded sale records with a non-null id and price, filed by sale hour."""
    rows = with_json_fields(feed, SALE_FIELDS, ["topic", "partition", "offset",
                                                truncate_seconds("timestamp", 3600).alias("sale_hour")])
    return (records_once(rows).where(F.col("id").isNotNull() & F.col("price").isNotNull())
            .select(F.lit("stream").alias("source"), "sale_hour", *LISTING_COLUMNS))


def seed_history(listings: DataFrame) -> DataFrame:
    """Labelled listings as the seed of the sales history."""
    return listings.where(F.col("price").isNotNull()).select(
        F.lit("seed").alias("source"), F.lit(None).cast("timestamp").alias("sale_hour"),
        *[F.col(c) for c in LISTING_COLUMNS])


def house_sales_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales history: seed listings plus every sale record."""
    seed = seed_history(read_table(spark, data_dir, "house_listings"))
    return seed.unionByName(sales_records_from(_sales(spark, data_dir)))


def house_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and data files of every closed hour, after the small files of the hourly archive were merged."""
    path = work_path(spark, "sales-archive")
    feed = read_table(spark, data_dir, "house_sales")
    sales_records_from(_sales(spark, data_dir)).write.partitionBy("sale_hour").parquet(path)
    latest = F.timestamp_micros(F.lit(feed.agg(F.unix_micros(F.max("timestamp"))).first()[0]))
    merge_closed_hours(spark, path, latest)
    files = live_files(spark, path).groupBy("hour").agg(F.count("*").alias("files"))
    sales = read_archive(spark, path).groupBy("sale_hour").agg(F.count("*").alias("sales"))
    return (sales.join(files, F.col("hour") == F.col("sale_hour")).where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= latest)
            .select("sale_hour", "sales", "files"))


def house_dataset_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Labelled listings split 40/50/10 into history, stream and unlabelled,
    and history 70/30 into train and test, by hashes of (id, seed)."""
    listings = read_table(spark, data_dir, "house_listings").where(F.col("price").isNotNull())
    return split_dataset(listings.select(*LISTING_COLUMNS), "id", seed)


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the price model trained on ``data_dir`` is kept."""
    import hashlib
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/models/house-price-{tag}"


def training_rows(archive: DataFrame) -> DataFrame:
    """Usable training rows (label and features non-null) with a 70/30 part."""
    cond = F.col("price").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    part = F.when(hash_percent("id", 0, "train-test") < 70, "train").otherwise("test")
    return archive.where(cond).withColumn("part", part)


def read_history(spark: SparkSession, seed_path: str, archive_path: str) -> DataFrame:
    """The sales history from its two folders: the seed listings and the
    hourly archive written by :func:`riverbed.streaming.run.archive_stream`
    (whose rows are :func:`sales_records_from` output)."""
    seed = spark.read.parquet(seed_path).select(*ARCHIVE_COLUMNS)
    archive = spark.read.parquet(archive_path).select(*ARCHIVE_COLUMNS)
    return seed.unionByName(archive)


def fit_price_model(history: DataFrame, path: str):
    """Fit and save the price model on a sales history; returns the model and
    the usable rows with their part."""
    from pyspark import StorageLevel
    rows = training_rows(history).select("id", "price", *FEATURES, "part")
    train = rows.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = train_regression(train, "price", FEATURES)
    finally:
        train.unpersist()
    save_model(model, path)
    return model, rows


def train_price_model(spark: SparkSession, data_dir: str, path: str | None = None):
    """Fit the price model on the archive's train part and save it.

    The solver passes over the training rows more than once, so the narrow
    training rows (label, features, part) are kept in memory and on disk for
    the fit instead of decoding the whole archive per pass; lost blocks are
    recomputed from the archive."""
    return fit_price_model(house_sales_archive(spark, data_dir), path or model_path(spark, data_dir))


def house_price_train(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train on all sales so far, save the model and report R2 per part."""
    model, rows = train_price_model(spark, data_dir, path)
    scored = rows.withColumn("_prediction", linear_prediction(model, FEATURES))
    return r2_by_group(scored, "price", "_prediction", "part").select("part", "rows", "r2")


def price_sums(history: DataFrame) -> DataFrame:
    """Per hour of the sales history, the sums that a fit of the price model needs of its train part."""
    return product_sums(training_rows(history).where(F.col("part") == "train"), "price", FEATURES, "sale_hour")


def start_price_sums(spark: SparkSession, sales: DataFrame, seed: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = "available_now") -> StreamingQuery:
    """Keep the sums of all sales at ``path`` up to date: of ``seed``, the earlier sales,
    once, and of every batch of the stream ``sales`` (:func:`sales_records_from`).

    However late a sale arrives, it counts. :func:`price_coefficients` retrains from the sums."""
    def add(batch: DataFrame, batch_id: int) -> None:
        price_sums(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    if not path_exists(spark, path):
        add(seed, -1)
    return foreach_batch(sales, add, checkpoint, trigger=trigger)


def price_coefficients(spark: SparkSession, path: str) -> dict[str, float] | None:
    """The price model as of the last stored sums. A batch stored twice after a failure counts once."""
    return fit_sums(spark.read.parquet(path).dropDuplicates(["batch_id", "sale_hour"]), FEATURES)


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature of a house adds to its price, by the price model of all sales so far."""
    found = fit_sums(price_sums(house_sales_archive(spark, data_dir)), FEATURES) or {}
    return spark.createDataFrame(list(found.items()), "feature string, coefficient double")


def saved_price_model(spark: SparkSession, data_dir: str, path: str | None = None):
    """The price model saved for this data; trained only when none has been saved."""
    path = path or model_path(spark, data_dir)
    return load_model(path) if path_exists(spark, path) else train_price_model(spark, data_dir, path)[0]


def house_price_predict(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Estimated prices of the houses on sale, from the saved model.

    Loads the model saved by :func:`house_price_train` (training it first only
    when none has been saved for this data). The same expression scores
    listings arriving on a stream."""
    model = saved_price_model(spark, data_dir, path)
    on_sale = read_table(spark, data_dir, "house_listings").where(F.col("price").isNull())
    return predicted_prices_from(model, on_sale)


def predicted_prices_from(model, listings: DataFrame) -> DataFrame:
    """(id, predicted_price) of listings, batch or streaming, from a loaded
    model; no retraining and no Python per row."""
    return listings.select("id", linear_prediction(model, FEATURES).alias("predicted_price"))


# DuckDB statements of the expected results, over the tables as views.
_SALES_SQL = """
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS t
    FROM house_sales WHERE topic = 'houses'"""
_PRICED_SQL = f"""
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(t) AND json_type(t, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price,
           CASE WHEN json_valid(t) AND json_type(t, '$.yr_built') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(t, '$.yr_built') AS BIGINT) END AS yr_built
    FROM ({_SALES_SQL})"""


def _decade_windows_sql(size_s: int, slide_s: int) -> str:
    copies = size_s // slide_s
    return f"""
SELECT decade_built, window_start, window_start + {size_s * 1000} AS window_end,
       sum(price) / count(price) AS avg_price, CAST(count(price) AS BIGINT) AS num_houses
FROM (
  SELECT yr_built - (yr_built % 10 + 10) % 10 AS decade_built, price,
         (CAST(floor((epoch_us("timestamp") // 1000) / {slide_s * 1000}) AS BIGINT) - k) * {slide_s * 1000}
           AS window_start
  FROM ({_PRICED_SQL}), range({copies}) r(k)
) GROUP BY decade_built, window_start"""


HOUSE_PRICE_DECADE_TUMBLING_SQL = _decade_windows_sql(120, 120)
HOUSE_PRICE_DECADE_HOPPING_SQL = _decade_windows_sql(300, 60)

HOUSE_PRICE_YEAR_RUNNING_SQL = f"""
SELECT yr_built, sum(price) / count(price) AS avg_price, CAST(count(price) AS BIGINT) AS num_houses
FROM ({_PRICED_SQL}) GROUP BY yr_built"""

HOUSE_DASHBOARD_CLOSED_WINDOWS_SQL = f"""
SELECT window_start, window_end, decade_built, num_houses, avg_price,
       coalesce(CAST(decade_built AS VARCHAR), 'null') || ': ' || CAST(num_houses AS VARCHAR)
       || ' houses at ' || coalesce(printf('%.2f', round(avg_price, 2)), 'null') || '$' AS line
FROM ({HOUSE_PRICE_DECADE_TUMBLING_SQL})
WHERE window_end <= (SELECT max((epoch_us("timestamp") // 1000)) FROM house_sales)"""

HOUSE_SALES_BY_DECADE_STREAM_SQL = f"""
SELECT "partition", "offset", price, yr_built - (yr_built % 10 + 10) % 10 AS decade_built,
       "timestamp" AS event_time
FROM ({_PRICED_SQL}) p
WHERE "offset" IS NOT NULL AND ("partition", "offset") IN (
  SELECT ("partition", "offset") FROM ({_SALES_SQL}) WHERE json_valid(t) AND json_type(t) = 'OBJECT')"""


def write_splits(split: DataFrame, path: str) -> None:
    """Write each split to its own table (``split=history`` and so on under
    ``path``), so the batch trainer, the stream emitter and the scorer each
    read only their own rows."""
    split.write.mode("overwrite").partitionBy("split").parquet(path)


def dashboard_batch_lines(windows: DataFrame) -> DataFrame:
    """Report lines of one micro-batch of closed windows, window by window and
    sorted by decade (for ``foreachBatch`` over an append-mode stream, where a
    window is emitted only once the watermark has passed its end)."""
    return (windows.select("window_start", "decade_built",
                           format_summary("decade_built", "num_houses", "avg_price").alias("line"))
                   .orderBy("window_start", F.col("decade_built").asc_nulls_first()))

HOUSE_WINDOW_LOOKUP_SQL = f"""
SELECT * FROM ({HOUSE_PRICE_DECADE_TUMBLING_SQL}) w
WHERE window_start < (SELECT max(epoch_us("timestamp") // 1000) FROM house_sales)
  AND (SELECT max(epoch_us("timestamp") // 1000) FROM house_sales) < window_end"""

HOUSE_LATE_WINDOW_REVISIONS_SQL = f"""
WITH s AS (
  SELECT *, epoch_us("timestamp") AS us,
         max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({_PRICED_SQL})
), kept AS (
  SELECT *, coalesce((us // 120000000) * 120000000 + 120000000 <= seen, false) AS late
  FROM s WHERE seen IS NULL OR us >= seen - 600000000
)
SELECT yr_built - (yr_built % 10 + 10) % 10 AS decade_built,
       (us // 120000000) * 120000 AS window_start,
       (us // 120000000) * 120000 + 120000 AS window_end,
       sum(price) / count(price) AS avg_price, CAST(count(price) AS BIGINT) AS num_houses,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_records
FROM kept GROUP BY 1, 2, 3"""


def _sale_field(name: str, typ: str) -> str:
    kinds = "('DOUBLE', 'BIGINT', 'UBIGINT')" if typ == "DOUBLE" else "('BIGINT', 'UBIGINT')"
    return (f"CASE WHEN json_valid(t) AND json_type(t, '$.{name}') IN {kinds} "
            f"THEN TRY_CAST(json_extract(t, '$.{name}') AS {typ}) END AS {name}")


HOUSE_SALES_ARCHIVE_SQL = f"""
SELECT 'seed' AS source, CAST(NULL AS TIMESTAMPTZ) AS sale_hour, id, price, bedrooms, bathrooms,
       sqft_living, sqft_lot, floors, waterfront, view, yr_built
FROM house_listings WHERE price IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'stream' AS source, make_timestamptz((epoch_us("timestamp") // 3600000000) * 3600000000)
           AS sale_hour,
         {_sale_field('id', 'BIGINT')}, {_sale_field('price', 'DOUBLE')},
         {_sale_field('bedrooms', 'INTEGER')}, {_sale_field('bathrooms', 'DOUBLE')},
         {_sale_field('sqft_living', 'INTEGER')}, {_sale_field('sqft_lot', 'INTEGER')},
         {_sale_field('floors', 'DOUBLE')}, {_sale_field('waterfront', 'INTEGER')},
         {_sale_field('view', 'INTEGER')}, {_sale_field('yr_built', 'INTEGER')}
  FROM ({_SALES_SQL}))
WHERE id IS NOT NULL AND price IS NOT NULL"""

HOUSE_ARCHIVE_COMPACTION_SQL = f"""
SELECT sale_hour, count(*) AS sales, CAST(1 AS BIGINT) AS files FROM ({HOUSE_SALES_ARCHIVE_SQL})
WHERE sale_hour + INTERVAL 1 HOUR <= (SELECT max("timestamp") FROM house_sales) GROUP BY sale_hour"""
