"""Web-shop walkthrough feeds: page views enriched by a users changelog,
filters and windows over them, order/shipment and warehouse joins, and merged
order feeds.

Topic ``pageviews`` carries ``viewtime,userid,pageid`` text; ``users`` is a
JSON changelog keyed by user id (null value deletes); ``new_orders`` and
``shipments`` are JSON events; ``warehouse_location`` and ``warehouse_size``
are JSON changelogs keyed by warehouse id; ``orders_local`` and
``orders_3rdparty`` carry orders with a nested address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.payload import decode_delimited, parse_once, with_json_fields
from riverbed.operators.asof import BUSY_ROWS, asof_join
from riverbed.operators.changelog import latest_by_key
from riverbed.operators.joins import interval_join, table_table_join
from riverbed.operators.reshape import filter_like, first_records, flatten_struct
from riverbed.operators.windows import window_count
from riverbed.sources.envelope import RECORD_ID, read_feed, records_once, stream_time, text_of

PAGEVIEW_FIELDS = "viewtime bigint, userid string, pageid string"
SITE_USER_FIELDS = "registertime bigint, gender string, regionid string, userid string"
ORDER_FIELDS = ("ordertime bigint, orderid bigint, itemid string, orderunits double, "
                "address struct<city: string, state: string, zipcode: int>")
NEW_ORDER_FIELDS = "order_id bigint, total_amount double, customer_name string"
SHIPMENT_FIELDS = "order_id bigint, shipment_id bigint, warehouse string"
ENRICHED_COLUMNS = ["partition", "offset", "userid", "pageid", "regionid", "gender"]


def _feed(spark, data_dir, topics=None):
    return read_feed(spark, data_dir, "site_feed", topics)


def decoded_pageviews(feed: DataFrame) -> DataFrame:
    """Typed page views with the record time, copies included."""
    v = parse_once(decode_delimited("value", PAGEVIEW_FIELDS))
    rows = feed.where(F.col("topic") == "pageviews").select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"), v.alias("_v"))
    return rows.select("topic", "partition", "offset", "_v.viewtime", "_v.userid", "_v.pageid", "event_time")


def pageviews_from(feed: DataFrame) -> DataFrame:
    """Typed page views, one row per record, with the record time."""
    return records_once(decoded_pageviews(feed), event_time="event_time")


def pageview_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views decoded into typed columns."""
    return pageviews_from(_feed(spark, data_dir, "pageviews")).select(
        "partition", "offset", "viewtime", "userid", "pageid", "event_time")


def site_user_changes_from(feed: DataFrame) -> DataFrame:
    """Users changelog records: key text, decoded payload, time and offset."""
    return with_json_fields(feed.where(F.col("topic") == "users"), SITE_USER_FIELDS,
                            [text_of("key").alias("user_key"), "timestamp", "offset", "partition",
                             F.col("value").isNull().alias("_tomb")])


def enriched_pageviews_from(feed: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Each view with the user record current at the view's time (left as-of)."""
    views = pageviews_from(feed).select("partition", "offset", F.col("userid").alias("_view_user"),
                                        "pageid", "event_time")
    users = site_user_changes_from(feed)
    joined = asof_join(views, users.withColumnRenamed("user_key", "_view_user"), "_view_user",
                       ["userid", "regionid", "gender"], event_time="event_time",
                       change_time="timestamp", change_order=["offset", "partition"],
                       deleted="_tomb", busy_rows=busy_rows)
    return joined.select(*ENRICHED_COLUMNS, "event_time")


def pageview_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views enriched with the user's region and gender as of the view."""
    return enriched_pageviews_from(_feed(spark, data_dir, ["pageviews", "users"])).select(
        *ENRICHED_COLUMNS)


def site_users_from(feed: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """The current users table; a null value deletes the user. With ``keep_deleted``,
    deleted users stay, flagged, so that readers of a stream can remove them."""
    table = latest_by_key(site_user_changes_from(feed), "user_key", ["timestamp", "offset", "partition"],
                          ["registertime", "gender", "regionid", "userid", "timestamp"],
                          deleted="_tomb", keep_deleted=keep_deleted)
    return table.withColumnRenamed("timestamp", "since")


def site_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users of the site as their latest records show them."""
    return site_users_from(_feed(spark, data_dir, "users"))


def female_views(enriched: DataFrame) -> DataFrame:
    """Views by users whose gender is exactly ``FEMALE``."""
    return enriched.where(F.coalesce(F.col("gender") == "FEMALE", F.lit(False)))


def pageview_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived stream of enriched views by female users."""
    return female_views(enriched_pageviews_from(
        _feed(spark, data_dir, ["pageviews", "users"]))).select(*ENRICHED_COLUMNS)


def pageview_region_like(spark: SparkSession, data_dir: str,
                         patterns: tuple[str, ...] = ("%_8", "%_9")) -> DataFrame:
    """Female views from regions matching any LIKE pattern."""
    fem = female_views(enriched_pageviews_from(_feed(spark, data_dir, ["pageviews", "users"])))
    return filter_like(fem, "regionid", list(patterns)).select(*ENRICHED_COLUMNS)


def pageview_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per gender and region in 30-second windows, groups above one."""
    enriched = enriched_pageviews_from(_feed(spark, data_dir, ["pageviews", "users"]))
    out = window_count(enriched, "event_time", "30 seconds", ["gender", "regionid"], "numusers",
                       more_than=1)
    return out.select("window_start", "window_end", "gender", "regionid", "numusers")


def pageview_user_page_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user and page in one-minute windows, pairs above one."""
    views = pageviews_from(_feed(spark, data_dir, "pageviews"))
    out = window_count(views, "event_time", "1 minute", ["userid", "pageid"], "visits",
                       more_than=1)
    return out.select("window_start", "window_end", "userid", "pageid", "visits")


def pageview_first_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Page ids of the first few views. Reading stops as soon as they are found."""
    views = decoded_pageviews(read_feed(spark, data_dir, "site_feed", "pageviews", min_partitions=1))
    return first_records(views.select(*RECORD_ID, "pageid"), n, RECORD_ID).select("pageid")


def _json_events(feed: DataFrame, topic: str, fields: str) -> DataFrame:
    rows = with_json_fields(feed.where(F.col("topic") == topic), fields,
                            ["topic", "partition", "offset", "timestamp"])
    return records_once(rows)


def shipped_orders_from(feed: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each new order paired with its shipments recorded within an hour of it.

    A stream needs ``lateness``: how late a record may arrive."""
    orders = _json_events(feed, "new_orders", NEW_ORDER_FIELDS).select(
        "order_id", "total_amount", "customer_name", F.col("timestamp").alias("order_time"))
    ships = _json_events(feed, "shipments", SHIPMENT_FIELDS).select(
        F.col("order_id").alias("ship_order_id"), "shipment_id", "warehouse",
        F.col("timestamp").alias("ship_time"))
    pairs = interval_join(orders, ships, "order_id", "ship_order_id", "order_time", "ship_time",
                          "1 hour", lateness)
    return pairs.select("order_id", "total_amount", "customer_name", "shipment_id", "warehouse")


def order_shipment_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders beside the shipments that followed or preceded them by an hour at most."""
    return shipped_orders_from(_feed(spark, data_dir, ["new_orders", "shipments"]))


def _current(feed: DataFrame, topic: str, fields: str, payload: list[str]) -> DataFrame:
    rows = with_json_fields(feed.where(F.col("topic") == topic), fields,
                            [text_of("key").alias("_key"), "timestamp", "offset", "partition",
                             F.col("value").isNull().alias("_tomb")])
    return latest_by_key(rows, "_key", ["timestamp", "offset", "partition"], payload,
                         deleted="_tomb").drop("_key")


def warehouse_current_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current warehouse locations joined to current sizes."""
    feed = _feed(spark, data_dir, ["warehouse_location", "warehouse_size"])
    loc = _current(feed, "warehouse_location", "warehouse_id bigint, city string, country string",
                   ["warehouse_id", "city", "country"])
    size = _current(feed, "warehouse_size", "warehouse_id bigint, square_footage double",
                    ["warehouse_id", "square_footage"])
    return table_table_join(loc, size, "warehouse_id").select(
        "warehouse_id", "city", "country", "square_footage")


ORDER_SOURCES = {"orders_local": "LOCAL", "orders_3rdparty": "3RD PARTY"}


def orders_from(feed: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Decoded orders of both feeds in one pass, tagged with their source."""
    topics = topics or ORDER_SOURCES
    src = None
    for t, label in topics.items():
        src = (F.when(F.col("topic") == t, F.lit(label)) if src is None
               else src.when(F.col("topic") == t, F.lit(label)))
    rows = with_json_fields(feed.where(F.col("topic").isin(list(topics))), ORDER_FIELDS,
                            ["topic", "partition", "offset", src.alias("src"),
                             *stream_time(feed)])
    return records_once(rows)


def orders_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local and third-party orders merged into one stream with their source."""
    orders = orders_from(_feed(spark, data_dir, list(ORDER_SOURCES)))
    return orders.select("src", "partition", "offset", "orderid", "ordertime", "itemid",
                         "orderunits")


def order_address_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address fields of each local order lifted to columns."""
    orders = orders_from(_feed(spark, data_dir, "orders_local"), {"orders_local": "LOCAL"})
    flat = flatten_struct(orders.select("orderid", "address"), "address")
    return flat.select("orderid", "city", "state", "zipcode")


def order_fulfilment_from(feed: DataFrame) -> DataFrame:
    """Every order with its shipments counted and whether one came within an hour.

    Shipments are first reduced to the count, earliest and latest time per order
    and hour. A span of two hours around the order holds a shipment of such an
    hour only if it holds the earliest or the latest one."""
    orders = with_json_fields(feed.where(F.col("topic") == "new_orders"), NEW_ORDER_FIELDS,
                              ["partition", "offset", F.col("timestamp").alias("order_time")])
    latest = latest_by_key(orders, "order_id", ["order_time", "offset", "partition"],
                           ["total_amount", "customer_name", "order_time"])
    hourly = (_json_events(feed, "shipments", SHIPMENT_FIELDS).where(F.col("order_id").isNotNull())
              .groupBy("order_id", F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    hour = F.expr("INTERVAL 1 HOUR")
    near = (F.col("first").between(F.col("order_time") - hour, F.col("order_time") + hour)
            | F.col("last").between(F.col("order_time") - hour, F.col("order_time") + hour))
    status = (F.when(F.col("shipments") == 0, "unshipped").when(F.col("near"), "within_hour").otherwise("outside_hour"))
    return (latest.join(hourly, "order_id", "left").groupBy("order_id", "total_amount", "customer_name", "order_time")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("shipments"), F.min("first").alias("first_shipment"),
                 F.max(near).alias("near"))
            .withColumn("status", status).drop("near"))


def order_fulfilment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order as shipped within the hour, shipped outside it, or not shipped."""
    return order_fulfilment_from(_feed(spark, data_dir, ["new_orders", "shipments"]))


# DuckDB statements of the expected results, over the tables as views.
_SITE_SQL = """
    SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(key)) AS k,
           value, try(decode(value)) AS t
    FROM site_feed"""


def _jint(path: str, typ: str = "BIGINT", t: str = "t") -> str:
    return (f"CASE WHEN json_valid({t}) AND json_type({t}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({t}, '{path}') AS {typ}) END")


def _jdbl(path: str, t: str = "t") -> str:
    return (f"CASE WHEN json_valid({t}) AND json_type({t}, '{path}') IN "
            f"('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract({t}, '{path}') AS DOUBLE) END")


def _jstr(path: str, t: str = "t") -> str:
    return f"CASE WHEN json_valid({t}) THEN json_extract_string({t}, '{path}') END"


PAGEVIEW_DECODE_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(trim(list_extract(p, 1)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(list_extract(p, 1)) AS BIGINT) END AS viewtime,
       list_extract(p, 2) AS userid, list_extract(p, 3) AS pageid, "timestamp" AS event_time
FROM (SELECT *, string_split(t, ',') AS p FROM ({_SITE_SQL}) WHERE topic = 'pageviews')"""

SITE_USERS_CURRENT_SQL = f"""
SELECT k AS user_key, {_jint('$.registertime')} AS registertime, {_jstr('$.gender')} AS gender,
       {_jstr('$.regionid')} AS regionid, {_jstr('$.userid')} AS userid, "timestamp" AS since
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY "timestamp" DESC, "offset" DESC,
                                   "partition" DESC) AS rn
      FROM ({_SITE_SQL}) WHERE topic = 'users' AND k IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL"""

SITE_USERS_CHANGES_SQL = f"""
SELECT k AS user_key, {_jint('$.registertime')} AS registertime, {_jstr('$.gender')} AS gender, {_jstr('$.regionid')} AS regionid,
       {_jstr('$.userid')} AS userid, "timestamp" AS ts, "offset" AS o, "partition" AS p, value IS NULL AS deletes
FROM ({_SITE_SQL}) WHERE topic = 'users' AND k IS NOT NULL"""

_ENRICHED_VIEWS_SQL = f"""
    WITH rows AS (
      SELECT "partition", "offset", userid AS k, pageid, event_time AS ts, 1 AS side,
             NULL AS st
      FROM ({PAGEVIEW_DECODE_SQL})
      UNION ALL
      SELECT "partition", "offset", k, NULL, "timestamp", 0,
             {{'userid': {_jstr('$.userid')}, 'regionid': {_jstr('$.regionid')},
               'gender': {_jstr('$.gender')}, 'deleted': value IS NULL}}
      FROM ({_SITE_SQL}) WHERE topic = 'users' AND k IS NOT NULL
    ), marked AS (
      SELECT *, last_value(st IGNORE NULLS) OVER (
                  PARTITION BY k ORDER BY ts, side, "offset", "partition"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
      FROM rows
    )
    SELECT "partition", "offset",
           CASE WHEN NOT cur.deleted THEN cur.userid END AS userid, pageid,
           CASE WHEN NOT cur.deleted THEN cur.regionid END AS regionid,
           CASE WHEN NOT cur.deleted THEN cur.gender END AS gender, ts
    FROM marked WHERE side = 1"""

PAGEVIEW_ENRICH_SQL = f"""
SELECT "partition", "offset", userid, pageid, regionid, gender FROM ({_ENRICHED_VIEWS_SQL})"""

PAGEVIEW_FEMALE_SQL = f"SELECT * FROM ({PAGEVIEW_ENRICH_SQL}) WHERE gender = 'FEMALE'"

PAGEVIEW_REGION_LIKE_SQL = f"""
SELECT * FROM ({PAGEVIEW_FEMALE_SQL}) WHERE regionid LIKE '%_8' OR regionid LIKE '%_9'"""

PAGEVIEW_REGION_WINDOWS_SQL = f"""
SELECT window_start, window_start + 30000 AS window_end, gender, regionid,
       CAST(count(*) AS BIGINT) AS numusers
FROM (SELECT *, CAST(floor((epoch_us(ts) // 1000) / 30000) AS BIGINT) * 30000 AS window_start
      FROM ({_ENRICHED_VIEWS_SQL}))
GROUP BY window_start, gender, regionid HAVING count(*) > 1"""

PAGEVIEW_USER_PAGE_WINDOWS_SQL = f"""
SELECT window_start, window_start + 60000 AS window_end, userid, pageid,
       CAST(count(*) AS BIGINT) AS visits
FROM (SELECT *, CAST(floor((epoch_us(event_time) // 1000) / 60000) AS BIGINT) * 60000 AS window_start
      FROM ({PAGEVIEW_DECODE_SQL}))
GROUP BY window_start, userid, pageid HAVING count(*) > 1"""

ORDER_SHIPMENT_WITHIN_HOUR_SQL = f"""
SELECT o.order_id, o.total_amount, o.customer_name, s.shipment_id, s.warehouse
FROM (SELECT {_jint('$.order_id')} AS order_id, {_jdbl('$.total_amount')} AS total_amount,
             {_jstr('$.customer_name')} AS customer_name, "timestamp" AS ts
      FROM ({_SITE_SQL}) WHERE topic = 'new_orders') o
JOIN (SELECT {_jint('$.order_id')} AS order_id, {_jint('$.shipment_id')} AS shipment_id,
             {_jstr('$.warehouse')} AS warehouse, "timestamp" AS ts
      FROM ({_SITE_SQL}) WHERE topic = 'shipments') s
  ON o.order_id = s.order_id AND s.ts >= o.ts - INTERVAL 1 HOUR AND s.ts <= o.ts + INTERVAL 1 HOUR"""


ORDER_FULFILMENT_STATUS_SQL = f"""
WITH o AS (
  SELECT * FROM (SELECT {_jint('$.order_id')} AS order_id, {_jdbl('$.total_amount')} AS total_amount,
                        {_jstr('$.customer_name')} AS customer_name, "timestamp" AS order_time, "offset", "partition"
                 FROM ({_SITE_SQL}) WHERE topic = 'new_orders')
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, "offset" DESC, "partition" DESC) = 1
), s AS (SELECT {_jint('$.order_id')} AS order_id, "timestamp" AS ts FROM ({_SITE_SQL}) WHERE topic = 'shipments')
SELECT order_id, any_value(total_amount) AS total_amount, any_value(customer_name) AS customer_name,
       any_value(order_time) AS order_time, CAST(count(ts) AS BIGINT) AS shipments, min(ts) AS first_shipment,
       CASE WHEN count(ts) = 0 THEN 'unshipped'
            WHEN bool_or(abs(epoch_us(ts) - epoch_us(order_time)) <= 3600000000) THEN 'within_hour'
            ELSE 'outside_hour' END AS status
FROM o LEFT JOIN s USING (order_id) GROUP BY order_id"""


def _current_sql(topic: str, cols: str) -> str:
    return f"""
      SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY "timestamp" DESC, "offset" DESC,
                                     "partition" DESC) AS rn
        FROM ({_SITE_SQL}) WHERE topic = '{topic}' AND k IS NOT NULL)
      WHERE rn = 1 AND value IS NOT NULL"""


WAREHOUSE_CURRENT_JOIN_SQL = f"""
SELECT l.warehouse_id, l.city, l.country, s.square_footage
FROM ({_current_sql('warehouse_location', f"{_jint('$.warehouse_id')} AS warehouse_id, "
                    f"{_jstr('$.city')} AS city, {_jstr('$.country')} AS country")}) l
JOIN ({_current_sql('warehouse_size', f"{_jint('$.warehouse_id')} AS warehouse_id, "
                    f"{_jdbl('$.square_footage')} AS square_footage")}) s
  ON l.warehouse_id = s.warehouse_id"""

ORDERS_TAGGED_UNION_SQL = f"""
SELECT CASE topic WHEN 'orders_local' THEN 'LOCAL' ELSE '3RD PARTY' END AS src,
       "partition", "offset", {_jint('$.orderid')} AS orderid,
       {_jint('$.ordertime')} AS ordertime, {_jstr('$.itemid')} AS itemid,
       {_jdbl('$.orderunits')} AS orderunits
FROM ({_SITE_SQL}) WHERE topic IN ('orders_local', 'orders_3rdparty')"""

ORDER_ADDRESS_CITY_SQL = f"""
SELECT {_jint('$.orderid')} AS orderid, {_jstr('$.address.city')} AS city,
       {_jstr('$.address.state')} AS state, {_jint('$.address.zipcode', 'INTEGER')} AS zipcode
FROM ({_SITE_SQL}) WHERE topic = 'orders_local'"""


def start_enriched_pageviews(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                             history_path: str, file_name_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             trigger: str | None = "available_now", **summing: int) -> StreamingQuery:
    """Stream page views from envelope files into a derived parquet table of
    enriched views (users changelog kept in ``history_path`` across restarts;
    ``summing`` says how often it is summed up)."""
    from riverbed.sources.envelope import stream_feed
    from riverbed.streaming.asof import append_parquet, run_history_asof
    feed = stream_feed(spark, source_dir, ["pageviews", "users"], max_files_per_trigger,
                       file_name_glob)
    return run_history_asof(spark, feed, history_path, F.col("topic") == "users", text_of("key"),
                            enriched_pageviews_from, append_parquet(out_path), checkpoint, trigger, **summing)


def run_enriched_pageviews(*args, **options) -> StreamingQuery:
    """Enriches all page views there are, then stops; takes what :func:`start_enriched_pageviews` takes."""
    query = start_enriched_pageviews(*args, **options)
    query.awaitTermination()
    return query


def warehouse_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the warehouse-join changelog: one row per warehouse key,
    flagged ``deleted`` when the join no longer holds that warehouse."""
    return warehouse_join_changes_from(_feed(spark, data_dir, ["warehouse_location",
                                                                "warehouse_size"]))


def warehouse_join_changes_from(feed: DataFrame) -> DataFrame:
    """The warehouse join as one aggregation that also runs as an update-mode
    stream: per record key, the latest location and the latest size are kept
    side by side (``max_by`` ignores rows of the other side), and each key's
    row says whether the joined warehouse currently exists (``deleted`` false)
    or was removed by a delete or by a side missing.

    A change on either side revises that key's row, and a delete emits the key
    flagged ``deleted`` so an upserting reader can drop it."""
    loc = with_json_fields(feed.where(F.col("topic") == "warehouse_location"),
                           "warehouse_id bigint, city string, country string",
                           ["topic", text_of("key").alias("_key"), "timestamp", "offset",
                            "partition", F.col("value").isNull().alias("_tomb")])
    size = with_json_fields(feed.where(F.col("topic") == "warehouse_size"),
                            "warehouse_id bigint, square_footage double",
                            ["topic", text_of("key").alias("_key"), "timestamp", "offset",
                             "partition", F.col("value").isNull().alias("_tomb")])
    rows = loc.unionByName(size, allowMissingColumns=True).where(F.col("_key").isNotNull())
    order = F.struct("timestamp", "offset", "partition")
    is_loc = F.col("topic") == "warehouse_location"
    latest = rows.groupBy("_key").agg(
        F.max_by(F.struct("_tomb", "warehouse_id", "city", "country"),
                 F.when(is_loc, order)).alias("l"),
        F.max_by(F.struct("_tomb", F.col("warehouse_id").alias("size_id"), "square_footage"),
                 F.when(~is_loc, order)).alias("s"))
    present = (F.col("l").isNotNull() & ~F.col("l._tomb") & F.col("s").isNotNull()
               & ~F.col("s._tomb") & (F.col("l.warehouse_id") == F.col("s.size_id")))
    return latest.select(F.col("_key").alias("key"), F.col("l.warehouse_id").alias("warehouse_id"),
                         F.col("l.city").alias("city"), F.col("l.country").alias("country"),
                         F.col("s.square_footage").alias("square_footage"),
                         (~F.coalesce(present, F.lit(False))).alias("deleted"))


def _latest_per_key_sql(topic: str) -> str:
    return f"""
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY "timestamp" DESC, "offset" DESC,
                                     "partition" DESC) AS rn
        FROM ({_SITE_SQL}) WHERE topic = '{topic}' AND k IS NOT NULL)
      WHERE rn = 1"""


WAREHOUSE_JOIN_CHANGELOG_SQL = f"""
SELECT coalesce(l.k, s.k) AS key, {_jint('$.warehouse_id', t='l.t')} AS warehouse_id,
       {_jstr('$.city', t='l.t')} AS city, {_jstr('$.country', t='l.t')} AS country,
       {_jdbl('$.square_footage', t='s.t')} AS square_footage,
       NOT coalesce(l.value IS NOT NULL AND s.value IS NOT NULL
                    AND {_jint('$.warehouse_id', t='l.t')} = {_jint('$.warehouse_id', t='s.t')},
                    false) AS deleted
FROM ({_latest_per_key_sql('warehouse_location')}) l
FULL OUTER JOIN ({_latest_per_key_sql('warehouse_size')}) s ON l.k = s.k"""
