"""Location game: dashboard counters, login notices, the online-user table and
sightings near player panels.

Topic ``pokemons`` carries sightings as JSON with a name, a type and a
position; topic ``users`` is a login changelog keyed by user id, where a null
value (tombstone) is a log-off. ``players`` holds the panel positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.payload import with_json_fields
from riverbed.functions.time import truncate_seconds
from riverbed.operators.aggregates import running_totals, signed_counts
from riverbed.operators.changelog import latest_by_key
from riverbed.operators.joins import radius_join, within_radius
from riverbed.sources.envelope import read_feed, read_table, records_once, stream_time, text_of

SIGHTING_FIELDS = "Name string, Type string, lat double, lon double"
USER_FIELDS = "id string, name string, age int"
# Player panels are a fixed table of at most about 60 rows.
PLAYERS_MAX_ROWS = 10_000


def _feed(spark, data_dir, topics=None):
    return read_feed(spark, data_dir, "game_feed", topics)


def counter_amounts(tombstone: str = "tombstone") -> dict:
    """Per-record contributions to the two dashboard counters: +1 per sighting,
    +1 per login and -1 per log-off (tombstone)."""
    is_sighting = F.col("topic") == "pokemons"
    is_user = F.col("topic") == "users"
    return {
        "sightings": F.when(is_sighting, 1).otherwise(0),
        "users_online": F.when(is_user & ~F.col(tombstone), 1)
                         .when(is_user & F.col(tombstone), -1).otherwise(0),
    }


def _counter_records(feed: DataFrame, *extra: str) -> DataFrame:
    """One narrow row per record: id, tombstone flag and ``extra`` columns."""
    extra = list(dict.fromkeys([*extra, *stream_time(feed)]))
    return records_once(feed.select("topic", "partition", "offset", *extra,
                                    F.col("value").isNull().alias("tombstone")))


def live_counters_from(feed: DataFrame) -> DataFrame:
    """Sightings so far, and users online as logins minus log-offs (a signed
    count that can go negative when a login was missed)."""
    return signed_counts(_counter_records(feed), counter_amounts())


def game_live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two dashboard counters over the whole game feed (one read of both
    topics, told apart by topic)."""
    return live_counters_from(_feed(spark, data_dir, ["pokemons", "users"]))


def game_counter_trace(spark: SparkSession, data_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """The counters as printed after each record, in event order
    (timestamp, topic, partition, offset)."""
    feed = _feed(spark, data_dir, ["pokemons", "users"])
    once = _counter_records(feed, "timestamp")
    traced = running_totals(once, counter_amounts(),
                            ["timestamp", "topic", "partition", "offset"], "timestamp",
                            bucket_seconds)
    return traced.select("topic", "partition", "offset", "sightings", "users_online")


def login_notices_from(feed: DataFrame) -> DataFrame:
    """One (user id, name) notice per login record; log-offs are skipped."""
    logins = feed.where(F.col("value").isNotNull())
    rows = with_json_fields(logins, "id string, name string",
                            ["topic", "partition", "offset", F.col("timestamp").alias("login_time")],
                            rename={"id": "user_id"})
    return (records_once(rows, event_time="login_time").where(F.col("user_id").isNotNull())
            .select("partition", "offset", "user_id", "name", "login_time"))


def login_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices for the mail sender, one per login."""
    return login_notices_from(_feed(spark, data_dir, "users"))


def online_users_from(feed: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Current logged-in users: the latest record per user key wins and a
    tombstone removes the user (``keep_deleted`` returns deletions flagged)."""
    rows = feed.select(text_of("key").alias("user_id"), "timestamp", "offset", "partition",
                       "value", F.col("value").isNull().alias("_tomb"))
    table = latest_by_key(rows, "user_id", ["timestamp", "offset", "partition"],
                          ["value", "timestamp"], deleted="_tomb", keep_deleted=keep_deleted)
    extra = ["deleted"] if keep_deleted else []
    users = with_json_fields(table, "name string, age int",
                             ["user_id", F.col("timestamp").alias("since"), *extra])
    return users.select("user_id", "name", "age", "since", *extra)


def online_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online-user table from the login changelog."""
    return online_users_from(_feed(spark, data_dir, "users"))


def online_users_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online-user table as an update stream carries it: one row per user
    key, with ``deleted`` true for users whose latest record is a log-off."""
    return online_users_from(_feed(spark, data_dir, "users"), keep_deleted=True)


def online_users_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently logged in, counted as live keys (never negative)."""
    return online_users(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("users"))


def sightings_from(feed: DataFrame) -> DataFrame:
    """Decoded sighting records, one row per record."""
    rows = with_json_fields(feed, SIGHTING_FIELDS,
                            ["topic", "partition", "offset", *stream_time(feed)],
                            rename={"Name": "name", "Type": "type"})
    return records_once(rows)


def sightings_near_point(spark: SparkSession, data_dir: str, lat0: float = 40.3222,
                         lon0: float = -3.5767, km: float = 50.0) -> DataFrame:
    """Sightings strictly nearer than ``km`` to one panel, with the distance."""
    s = sightings_from(_feed(spark, data_dir, "pokemons"))
    near = within_radius(s, lat0, lon0, km)
    return near.select("partition", "offset", "name", "type", "lat", "lon", "distance_km")


def sightings_near_players(spark: SparkSession, data_dir: str, km: float = 50.0) -> DataFrame:
    """Every (panel, sighting) pair strictly nearer than ``km``, all panels at once."""
    s = sightings_from(_feed(spark, data_dir, "pokemons"))
    players = read_table(spark, data_dir, "players").select(
        "player_id", F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon"))
    pairs = radius_join(s, players, km, centers_max_rows=PLAYERS_MAX_ROWS)
    return pairs.select("player_id", F.col("center_lat").alias("player_lat"),
                        F.col("center_lon").alias("player_lon"), "partition", "offset", "name",
                        "distance_km")


def user_sessions_from(feed: DataFrame) -> DataFrame:
    """Each user's logins paired with the log-off that ended them.

    A session runs from the first login while offline to the next log-off;
    logins in between belong to it, and a log-off while offline is ignored."""
    records = records_once(feed.select("topic", "partition", "offset", "timestamp", text_of("key").alias("user_id"),
                                       F.col("value").isNotNull().alias("login"))).where(F.col("user_id").isNotNull())
    in_order = Window.partitionBy("user_id").orderBy("timestamp", "offset", "partition")
    online = F.coalesce(F.lag("login").over(in_order), F.lit(False))
    starts = F.when(F.col("login") & ~F.col("online"), 1).otherwise(0)
    numbered = (records.withColumn("online", online).where(F.col("login") | F.col("online"))
                .withColumn("session", F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min(F.when(F.col("login"), F.col("timestamp"))).alias("login_time"),
        F.max(F.when(~F.col("login"), F.col("timestamp"))).alias("logoff_time"),
        F.count_if("login").alias("logins"))
    duration = F.expr("(unix_micros(logoff_time) - unix_micros(login_time)) div 1000")
    return sessions.select("user_id", "session", "login_time", "logoff_time", duration.alias("duration_ms"), "logins")


def game_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play sessions of every user, the open ones included."""
    return user_sessions_from(_feed(spark, data_dir, "users"))


def online_hourly_from(feed: DataFrame) -> DataFrame:
    """Per hour, the most users online at one moment, the first such moment, and the average.

    Sessions are reduced to the change in users at each instant. Every hour gets a
    change of zero at its start, so it shows the users it began with."""
    sessions = user_sessions_from(feed).where("logoff_time is null or logoff_time > login_time")
    changes = sessions.select(F.explode(F.array(F.struct(F.col("login_time").alias("at"), F.lit(1).alias("change")),
                                                F.struct(F.col("logoff_time").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    keyed = feed.where(text_of("key").isNotNull())
    ends = keyed.agg(F.min(F.when(F.col("value").isNotNull(), F.col("timestamp"))).alias("first"), F.max("timestamp").alias("last"))
    hours = ends.where("first is not null").select(
        F.explode(F.sequence(truncate_seconds("first", 3600), truncate_seconds("last", 3600), F.expr("INTERVAL 1 HOUR"))).alias("at"), F.lit(0).alias("change"))
    instants = changes.where("at is not null").unionAll(hours).groupBy("at").agg(F.sum("change").alias("change"))
    levels = running_totals(instants, {"users": F.col("change")}, ["at"], "at").withColumn("hour_start", truncate_seconds("at", 3600))
    # Each change lasts until the end of the hour, and the users at its start stay all of it.
    into = F.unix_micros("at") - F.unix_micros("hour_start")
    present = F.when(into == 0, F.col("users")).otherwise(F.col("change")) * (3_600_000_000 - into)
    return levels.groupBy("hour_start").agg(
        F.max("users").alias("peak_users"), F.max_by("at", F.struct("users", -into)).alias("peak_time"),
        (F.sum(present) / 3_600_000_000).alias("avg_users"))


def game_online_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy the game is in each hour, to plan its servers."""
    return online_hourly_from(_feed(spark, data_dir, "users"))


# DuckDB statements of the expected results, over the tables as views.
_GAME_SQL = """
    SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS t
    FROM game_feed"""

GAME_LIVE_COUNTERS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE topic = 'pokemons') AS BIGINT) AS sightings,
       CAST(coalesce(sum(CASE WHEN topic = 'users' AND value IS NOT NULL THEN 1
                              WHEN topic = 'users' THEN -1 ELSE 0 END), 0) AS BIGINT)
         AS users_online
FROM ({_GAME_SQL})"""

GAME_COUNTER_TRACE_SQL = f"""
SELECT topic, "partition", "offset",
       CAST(sum(CASE WHEN topic = 'pokemons' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS sightings,
       CAST(sum(CASE WHEN topic = 'users' AND value IS NOT NULL THEN 1
                     WHEN topic = 'users' THEN -1 ELSE 0 END) OVER w AS BIGINT) AS users_online
FROM ({_GAME_SQL}) WHERE topic IN ('pokemons', 'users')
WINDOW w AS (ORDER BY "timestamp", topic, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOGIN_NOTICES_SQL = f"""
SELECT "partition", "offset", json_extract_string(t, '$.id') AS user_id,
       json_extract_string(t, '$.name') AS name, "timestamp" AS login_time
FROM ({_GAME_SQL})
WHERE topic = 'users' AND value IS NOT NULL AND json_valid(t)
  AND json_extract_string(t, '$.id') IS NOT NULL"""

ONLINE_USERS_SQL = f"""
SELECT user_id,
       CASE WHEN json_valid(t) THEN json_extract_string(t, '$.name') END AS name,
       CASE WHEN json_valid(t) AND json_type(t, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(t, '$.age') AS INTEGER) END AS age,
       "timestamp" AS since
FROM (SELECT try(decode(key)) AS user_id, t, value, "timestamp",
             row_number() OVER (PARTITION BY try(decode(key))
                                ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS rn
      FROM ({_GAME_SQL}) WHERE topic = 'users' AND key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL"""

ONLINE_USERS_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS users FROM ({ONLINE_USERS_SQL})"

_SIGHTINGS_SQL = f"""
    SELECT "partition", "offset",
           CASE WHEN json_valid(t) THEN json_extract_string(t, '$.Name') END AS name,
           CASE WHEN json_valid(t) THEN json_extract_string(t, '$.Type') END AS type,
           CASE WHEN json_valid(t) AND json_type(t, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(t, '$.lat') AS DOUBLE) END AS lat,
           CASE WHEN json_valid(t) AND json_type(t, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(t, '$.lon') AS DOUBLE) END AS lon
    FROM ({_GAME_SQL}) WHERE topic = 'pokemons'"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    raw = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
           f"cos(radians({lat1})) * cos(radians({lat2})) * "
           f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    a = f"(CASE WHEN {raw} < 0 THEN 0.0 WHEN {raw} > 1 THEN 1.0 ELSE {raw} END)"
    return f"round(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})), 2)"


SIGHTINGS_NEAR_POINT_SQL = f"""
SELECT "partition", "offset", name, type, lat, lon, d AS distance_km
FROM (SELECT *, {_haversine_sql('40.3222', '-3.5767', 'lat', 'lon')} AS d FROM ({_SIGHTINGS_SQL}))
WHERE d < 50"""

SIGHTINGS_NEAR_PLAYERS_SQL = f"""
SELECT player_id, player_lat, player_lon, "partition", "offset", name, d AS distance_km
FROM (SELECT p.player_id, p.lat AS player_lat, p.lon AS player_lon, s."partition", s."offset",
             s.name, {_haversine_sql('p.lat', 'p.lon', 's.lat', 's.lon')} AS d
      FROM players p, ({_SIGHTINGS_SQL}) s)
WHERE d < 50"""

ONLINE_USERS_CHANGELOG_SQL = f"""
SELECT user_id,
       CASE WHEN json_valid(t) THEN json_extract_string(t, '$.name') END AS name,
       CASE WHEN json_valid(t) AND json_type(t, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(t, '$.age') AS INTEGER) END AS age,
       "timestamp" AS since, value IS NULL AS deleted
FROM (SELECT try(decode(key)) AS user_id, t, value, "timestamp",
             row_number() OVER (PARTITION BY try(decode(key))
                                ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS rn
      FROM ({_GAME_SQL}) WHERE topic = 'users' AND key IS NOT NULL)
WHERE rn = 1"""

GAME_USER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT try(decode(key)) AS user_id, "timestamp" AS ts, "offset", "partition", value IS NOT NULL AS login
  FROM ({_GAME_SQL}) WHERE topic = 'users' AND key IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT login) OVER (PARTITION BY user_id ORDER BY ts, "offset", "partition"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS logoffs_before
  FROM r
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY stretch) AS session, login_time, logoff_time,
       CAST((epoch_us(logoff_time) - epoch_us(login_time)) // 1000 AS BIGINT) AS duration_ms, logins
FROM (SELECT user_id, logoffs_before AS stretch, min(ts) FILTER (WHERE login) AS login_time,
             max(ts) FILTER (WHERE NOT login) AS logoff_time, CAST(count(*) FILTER (WHERE login) AS BIGINT) AS logins
      FROM numbered GROUP BY user_id, logoffs_before)
WHERE logins > 0"""


GAME_ONLINE_HOURLY_SQL = f"""
WITH s AS (SELECT login_time, coalesce(logoff_time, TIMESTAMPTZ '9999-01-01') AS logoff_time FROM ({GAME_USER_SESSIONS_SQL})),
h AS (
  SELECT unnest(generate_series(date_trunc('hour', (SELECT min(login_time) FROM s)), date_trunc('hour', max("timestamp")), INTERVAL 1 HOUR)) AS hour_start
  FROM game_feed WHERE topic = 'users' AND key IS NOT NULL
), levels AS (
  SELECT p.moment, count(s.login_time) AS users
  FROM (SELECT hour_start AS moment FROM h UNION SELECT login_time FROM s UNION SELECT logoff_time FROM s) p
  LEFT JOIN s ON s.login_time <= p.moment AND p.moment < s.logoff_time GROUP BY p.moment
), spent AS (
  SELECT hour_start, sum(greatest(epoch_us(least(logoff_time, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(login_time, hour_start)), 0)) AS us
  FROM h LEFT JOIN s ON login_time < hour_start + INTERVAL 1 HOUR AND logoff_time > hour_start GROUP BY hour_start
)
SELECT hour_start, CAST(max(users) AS BIGINT) AS peak_users, arg_max(moment, (users, -epoch_us(moment))) AS peak_time,
       any_value(coalesce(us, 0)) / 3600000000 AS avg_users
FROM h JOIN levels ON moment >= hour_start AND moment < hour_start + INTERVAL 1 HOUR JOIN spent USING (hour_start) GROUP BY hour_start"""
