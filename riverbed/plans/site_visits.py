"""Visits to the site, and the history of its users' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.payload import with_json_fields
from riverbed.functions.time import time_bucket
from riverbed.plans.site import PAGEVIEW_DECODE_SQL, SITE_USER_FIELDS, SITE_USERS_CHANGES_SQL, pageviews_from
from riverbed.sources.envelope import read_feed, records_once, text_of

# A visit ends after this long without a view.
GAP_SECONDS = 1800


def view_buckets(feed: DataFrame) -> DataFrame:
    """Page views summed up per user and half hour.

    Views in one bucket are never further apart than a visit's longest gap, so they
    belong to one visit. On a stream this is the state of the visits: it has a row per
    active half hour, takes late views, and :func:`sessions_of_buckets` makes visits of it.
    """
    named = lambda c: F.nullif(F.col(c), F.lit("")).alias(c)
    views = pageviews_from(feed).select(named("userid"), named("pageid"), "event_time", F.struct("event_time", "offset", "partition").alias("at"))
    return (views.where("userid is not null").groupBy("userid", time_bucket("event_time", GAP_SECONDS).alias("bucket"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("views"), F.collect_set("pageid").alias("pages"),
                 F.min_by("pageid", "at").alias("entry_page"), F.max_by("pageid", "at").alias("exit_page")))


def sessions_of_buckets(buckets: DataFrame) -> DataFrame:
    """Visits from what :func:`view_buckets` returns. One task orders the half hours of a user, not the views."""
    by_time = Window.partitionBy("userid").orderBy("bucket")
    starts = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time)) > GAP_SECONDS * 1_000_000, F.lit(True))
    numbered = buckets.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(by_time))
    return (numbered.groupBy("userid", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("views").alias("views"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("bigint").alias("pages"),
                 F.min_by("entry_page", "bucket").alias("entry_page"), F.max_by("exit_page", "bucket").alias("exit_page")).drop("visit"))


def pageview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's page views grouped into visits that end after half an hour without a view."""
    return sessions_of_buckets(view_buckets(read_feed(spark, data_dir, "site_feed", "pageviews")))


def site_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a site user's record, with the time span in which it was in force.

    A version ends where the user's next record begins, be it a deletion."""
    feed = read_feed(spark, data_dir, "site_feed", "users")
    records = records_once(with_json_fields(feed, SITE_USER_FIELDS, ["topic", "partition", "offset", "timestamp", text_of("key").alias("user_key"),
                                                                     F.col("value").isNull().alias("deletes")])).where("user_key is not null")
    by_time = Window.partitionBy("user_key").orderBy("timestamp", "offset", "partition")
    spans = records.withColumn("valid_to", F.lead("timestamp").over(by_time)).withColumn("version", F.count_if(~F.col("deletes")).over(by_time))
    return spans.where("not deletes").select("user_key", "version", "registertime", "gender", "regionid", "userid", F.col("timestamp").alias("valid_from"), "valid_to")


# DuckDB statements of the expected results, over the tables as views.
PAGEVIEW_SESSIONS_SQL = f"""
WITH views AS (SELECT userid, nullif(pageid, '') AS pageid, event_time AS ts, "offset" AS o, "partition" AS p
               FROM ({PAGEVIEW_DECODE_SQL}) WHERE userid <> ''),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM views
           WINDOW w AS (PARTITION BY userid ORDER BY ts, o, p)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY userid ORDER BY ts, o, p) AS visit FROM marked)
SELECT userid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views, count(DISTINCT pageid) AS pages,
       first(pageid ORDER BY ts, o, p) AS entry_page, last(pageid ORDER BY ts, o, p) AS exit_page
FROM numbered GROUP BY userid, visit"""

SITE_USER_HISTORY_SQL = f"""
SELECT user_key, row_number() OVER (PARTITION BY user_key ORDER BY ts, o, p) AS version, registertime, gender, regionid, userid, ts AS valid_from, valid_to
FROM (SELECT *, lead(ts) OVER (PARTITION BY user_key ORDER BY ts, o, p) AS valid_to FROM ({SITE_USERS_CHANGES_SQL}))
WHERE NOT deletes"""
