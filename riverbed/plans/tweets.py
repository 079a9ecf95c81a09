"""Message feed: validation, fan-out of embedded authors, author joins,
activity windows, hashtag and ASCII filters, and the archive replay.

Topic ``stream`` carries messages as JSON (id, text, created_at and an embedded
``user`` object) plus limit/delete notices; ``archive`` holds archived lines
``{"id", "userId", "createdAt"}`` in file order; ``profiles`` is a keyed topic
of user names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.payload import decode_json, json_type, parse_once, with_json_fields
from riverbed.functions.text import ascii_only, has_hashtag
from riverbed.functions.time import parse_event_time, truncate_seconds
from riverbed.operators.joins import bag_join
from riverbed.operators.reshape import fan_out
from riverbed.operators.windows import panes, window_count, windows_of_panes
from riverbed.sources.envelope import read_feed, records_once, text_of

MESSAGE_FIELDS = ("created_at string, id bigint, text string, "
                  "user struct<id: bigint, screen_name: string, location: string, name: string>")
RAW_USER_FIELDS = "user string"
ARCHIVE_FIELDS = "id string, userId string, createdAt string"
PROFILE_FIELDS = "id string, name string"


def _feed(spark, data_dir, topics=None):
    return read_feed(spark, data_dir, "tweet_feed", topics)


def messages_from(feed: DataFrame, fields: str = MESSAGE_FIELDS,
                  with_time: bool = False, text_checked: bool = False, notices: bool = False) -> DataFrame:
    """Stream records decoded as messages (struct ``m`` of ``fields``), one row
    per record (all kept). Declare only the fields a query needs: they are the
    columns the dedup shuffle carries. With ``text_checked``, ``m`` is null where
    the text is not a JSON string (the decoder reads a number as text, too). With
    ``notices``, ``whole`` is any JSON object, with its notice fields."""
    extra = ["timestamp"] if with_time or feed.isStreaming else []
    extra += [parse_once(decode_json("value", "limit string, delete string")).alias("whole")] if notices else []
    rows = feed.where(F.col("topic") == "stream").select(
        "topic", "partition", "offset", *extra,
        parse_once(F.when(json_type("value", "text") == "STRING", decode_json("value", fields))
                   if text_checked else decode_json("value", fields)).alias("m"))
    return records_once(rows)


VALID_FIELDS = "id bigint, text string, user struct<id: bigint>"


def valid_message() -> F.Column:
    """A message has a non-null integer id, a text and a user with an id."""
    return (F.col("m.id").isNotNull() & F.col("m.text").isNotNull()
            & F.col("m.user.id").isNotNull())


def tweet_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that parse as a message with its required fields."""
    fields = "created_at string, id bigint, text string, user struct<id: bigint, screen_name: string>"
    m = messages_from(_feed(spark, data_dir, "stream"), fields, text_checked=True).where(valid_message())
    return m.select("partition", "offset", F.col("m.id").alias("id"), F.col("m.text").alias("text"),
                    F.col("m.user.id").alias("user_id"),
                    F.col("m.user.screen_name").alias("screen_name"),
                    F.col("m.created_at").alias("created_at"))


def skip_reason() -> F.Column:
    """Why a record decoded with ``text_checked`` is skipped; null if it is kept.

    A notice has a ``limit`` or ``delete`` object instead of a message."""
    kept = F.col("whole").isNotNull() & F.coalesce(valid_message(), F.lit(False))
    notice = F.col("whole.limit").isNotNull() | F.col("whole.delete").isNotNull()
    return F.when(~kept, F.when(F.col("whole").isNull(), "malformed").when(notice, "notice").otherwise("missing field"))


def tweet_skipped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped stream records counted per kind: notice, malformed, missing field."""
    rows = messages_from(_feed(spark, data_dir, "stream"), VALID_FIELDS, text_checked=True, notices=True)
    return rows.select(skip_reason().alias("kind")).where(F.col("kind").isNotNull()).groupBy("kind").count()


def tweet_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message record as route ``msgs`` (whole value) and route ``users``
    (its embedded user object), from one read."""
    feed = _feed(spark, data_dir, "stream")
    rows = records_once(with_json_fields(feed, RAW_USER_FIELDS,
                                         ["topic", "partition", "offset",
                                          text_of("value").alias("raw"),
                                          F.startswith(json_type("value", "user"), F.lit("OBJECT")).alias("holds_user")]))
    # A value with anything after its object counts as malformed: no user is read from it.
    holders = rows.where("holds_user and user is not null")
    return fan_out(holders, {"msgs": F.col("raw"), "users": F.col("user")},
                   keep=["partition", "offset"])


def fan_out_topic_records(routes: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Fan-out rows as topic records for one Kafka sink: each route's rows go
    to their own topic (the sink honours a per-row ``topic`` column)."""
    topics = topics or {"msgs": "msgs", "users": "users"}
    topic = None
    for route, name in topics.items():
        topic = (F.when(F.col("route") == route, F.lit(name)) if topic is None
                 else topic.when(F.col("route") == route, F.lit(name)))
    return routes.select(topic.alias("topic"), F.col("value"))


def author_pairs_from(feed: DataFrame) -> DataFrame:
    """Messages joined to every author record published with them (bag
    semantics: n messages by one author give n x n rows)."""
    fields = ("id bigint, text string, "
              "user struct<id: bigint, screen_name: string, location: string, name: string>")
    m = messages_from(feed, fields).where(F.col("m.user").isNotNull())
    messages = m.select(F.col("m.id").alias("message_id"), F.col("m.text").alias("text"),
                        F.col("m.user.id").alias("_msg_user"))
    authors = m.select(F.col("m.user.id").alias("user_id"),
                       F.col("m.user.screen_name").alias("screen_name"),
                       F.col("m.user.location").alias("location"),
                       F.col("m.user.name").alias("name"))
    pairs = bag_join(messages, authors, "_msg_user", "user_id",
                     ["user_id", "screen_name", "location", "name"])
    return pairs.select("message_id", "text", "user_id", "screen_name", "location", "name")


def tweet_author_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message beside every author record of its author."""
    return author_pairs_from(_feed(spark, data_dir, "stream"))


def activity_panes(feed: DataFrame) -> DataFrame:
    """Messages per author and two seconds, of which :func:`activity_of_panes` makes windows."""
    messages = messages_from(feed, "user struct<id: bigint>", with_time=True)
    return panes(messages.select("timestamp", F.col("m.user.id").alias("user_id")), "timestamp", "2 seconds", ["user_id"],
                 {"count": F.count(F.lit(1))})


def activity_of_panes(counted: DataFrame) -> DataFrame:
    """Messages per author in 10-second windows sliding every 2 seconds, from stored panes."""
    windows = windows_of_panes(counted, "10 seconds", "2 seconds", ["user_id"], ["count"])
    return windows.select("window_start", "window_end", "user_id", "count")


def activity_from(messages: DataFrame, watermark: str | None = "1 minute") -> DataFrame:
    """Messages per author in 10-second windows sliding every 2 seconds."""
    rows = messages.select("timestamp", F.col("m.user.id").alias("user_id"))
    out = window_count(rows, "timestamp", "10 seconds", ["user_id"], "count", slide="2 seconds",
                       watermark=watermark)
    return out.select("window_start", "window_end", "user_id", "count")


def tweet_activity_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per author over sliding windows (complete-mode result)."""
    return activity_from(messages_from(_feed(spark, data_dir, "stream"),
                                       "user struct<id: bigint>", with_time=True))


def tweet_hashtag_filter(spark: SparkSession, data_dir: str, tag: str = "datos") -> DataFrame:
    """Valid messages carrying ``#tag`` as a whole tag, in any case."""
    m = messages_from(_feed(spark, data_dir, "stream"), VALID_FIELDS, text_checked=True).where(valid_message())
    return (m.where(has_hashtag(F.col("m.text"), tag))
             .select("partition", "offset", F.col("m.id").alias("id"), F.col("m.text").alias("text")))


def tweet_ascii_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid message texts with every non-ASCII character deleted."""
    m = messages_from(_feed(spark, data_dir, "stream"), VALID_FIELDS, text_checked=True).where(valid_message())
    return m.select("partition", "offset", F.col("m.id").alias("id"),
                    ascii_only(F.col("m.text")).alias("text_ascii"))


def archive_lines_from(feed: DataFrame, fmt: str = "MMM d, yyyy h:mm:ss a") -> DataFrame:
    """Archived lines with id, event time in epoch ms and the raw line; lines
    without a usable time are dropped."""
    rows = with_json_fields(feed.where(F.col("topic") == "archive"), ARCHIVE_FIELDS,
                            ["topic", "partition", "offset", text_of("value").alias("line")])
    rows = rows.select("topic", "partition", "offset", "id",
                       parse_event_time("createdAt", fmt).alias("event_ms"), "line")
    return records_once(rows).where(F.col("event_ms").isNotNull())


def tweet_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as (offset, id, event_ms, line)."""
    return archive_lines_from(_feed(spark, data_dir, "archive")).select(
        "offset", "id", "event_ms", "line")


def replay_offsets_from(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Milliseconds since the first line (lowest offset) divided by ``factor``,
    truncated toward zero. The first time is a scalar subquery, not a window
    over all lines."""
    first = lines.select(F.min_by("event_ms", "offset")).scalar()
    delay = (F.col("event_ms") - first).cast("bigint")
    trunc = F.when(delay >= 0, F.floor(delay / factor)).otherwise(-F.floor(-delay / factor))
    return lines.select("offset", "id", "event_ms", trunc.cast("bigint").alias("delay_ms"))


def tweet_replay_offsets(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Replay delays of the archived lines at ``factor`` times real speed."""
    return replay_offsets_from(tweet_archive_scan(spark, data_dir), factor)


def archive_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages with the names of every profile record of their user."""
    feed = _feed(spark, data_dir, ["archive", "profiles"])
    archive = records_once(with_json_fields(feed.where(F.col("topic") == "archive"),
                                            ARCHIVE_FIELDS, ["topic", "partition", "offset"]))
    profiles = records_once(with_json_fields(feed.where(F.col("topic") == "profiles"),
                                             PROFILE_FIELDS, ["topic", "partition", "offset"],
                                             rename={"id": "_pid"}))
    joined = archive.join(profiles, archive["userId"] == profiles["_pid"], "inner")
    return joined.select("id", "userId", "createdAt", "name")


def hashtags_from(feed: DataFrame) -> DataFrame:
    """``timestamp, user_id, tag``: the distinct lower-case tags of each message.

    Tags are found before copies are removed, so texts are never shuffled."""
    decoded = feed.where(F.col("topic") == "stream").select(
        "topic", "partition", "offset", "timestamp",
        parse_once(F.when(json_type("value", "text") == "STRING", decode_json("value", VALID_FIELDS))).alias("m"))
    tags = F.transform(F.regexp_extract_all("m.text", F.lit(r"#([\p{L}\p{Nd}_]+)")), F.lower)
    tagged = decoded.where(valid_message()).select(
        "topic", "partition", "offset", "timestamp", F.col("m.user.id").alias("user_id"), F.array_distinct(tags).alias("tags"))
    return records_once(tagged.where(F.size("tags") > 0)).select("timestamp", "user_id", F.explode("tags").alias("tag"))


def hashtag_trends_hourly(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` tags carried by most messages in each hour, with their number of authors."""
    per_author = (hashtags_from(_feed(spark, data_dir, "stream"))
                  .groupBy(truncate_seconds("timestamp", 3600).alias("hour_start"), "tag", "user_id").agg(F.count("*").alias("n")))
    per_tag = per_author.groupBy("hour_start", "tag").agg(F.sum("n").alias("messages"), F.count("*").alias("authors"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("messages"), "tag"))
    return per_tag.withColumn("rank", rank).where(F.col("rank") <= k).select("hour_start", "rank", "tag", "messages", "authors")


# DuckDB statements of the expected results, over the tables as views.
_TWEET_SQL = """
    SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS t
    FROM tweet_feed"""
_VALID_MESSAGES_SQL = f"""
    SELECT * FROM ({_TWEET_SQL})
    WHERE topic = 'stream' AND json_valid(t) AND json_type(t) = 'OBJECT'
      AND json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(t, '$.text') = 'VARCHAR'
      AND json_type(t, '$.user') = 'OBJECT'
      AND json_type(t, '$.user.id') IN ('BIGINT', 'UBIGINT')"""

TWEET_DROP_MALFORMED_SQL = f"""
SELECT "partition", "offset", CAST(json_extract(t, '$.id') AS BIGINT) AS id,
       json_extract_string(t, '$.text') AS text,
       CAST(json_extract(t, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(t, '$.user.screen_name') AS screen_name,
       json_extract_string(t, '$.created_at') AS created_at
FROM ({_VALID_MESSAGES_SQL})"""

TWEET_ASCII_TEXT_SQL = f"""
SELECT "partition", "offset", CAST(json_extract(t, '$.id') AS BIGINT) AS id,
       regexp_replace(json_extract_string(t, '$.text'), '[^\\x00-\\x7F]', '', 'g') AS text_ascii
FROM ({_VALID_MESSAGES_SQL})"""

TWEET_HASHTAG_FILTER_SQL = f"""
SELECT "partition", "offset", CAST(json_extract(t, '$.id') AS BIGINT) AS id,
       json_extract_string(t, '$.text') AS text
FROM ({_VALID_MESSAGES_SQL})
WHERE regexp_matches(lower(json_extract_string(t, '$.text')), '#datos([^\\p{{L}}\\p{{N}}_]|$)')"""

TWEET_AUTHOR_JOIN_SQL = f"""
WITH m AS (
  SELECT CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(t, '$.id') AS BIGINT) END AS message_id,
         json_extract_string(t, '$.text') AS text,
         CASE WHEN json_type(t, '$.user.id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(t, '$.user.id') AS BIGINT) END AS user_id,
         json_extract_string(t, '$.user.screen_name') AS screen_name,
         json_extract_string(t, '$.user.location') AS location,
         json_extract_string(t, '$.user.name') AS name
  FROM ({_TWEET_SQL})
  WHERE topic = 'stream' AND json_valid(t) AND json_type(t, '$.user') = 'OBJECT'
)
SELECT a.message_id, a.text, b.user_id, b.screen_name, b.location, b.name
FROM m a JOIN m b ON a.user_id = b.user_id"""

TWEET_ACTIVITY_SLIDING_SQL = f"""
SELECT window_start, window_start + 10000 AS window_end, user_id, CAST(count(*) AS BIGINT) AS count
FROM (SELECT (CAST(floor((epoch_us("timestamp") // 1000) / 2000) AS BIGINT) - k) * 2000 AS window_start,
             CASE WHEN json_valid(t) AND json_type(t, '$.user.id') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(t, '$.user.id') AS BIGINT) END AS user_id
      FROM ({_TWEET_SQL}), range(5) r(k) WHERE topic = 'stream')
GROUP BY window_start, user_id"""

TWEET_ARCHIVE_SCAN_SQL = f"""
SELECT "offset", id, event_ms, line FROM (
  SELECT "offset", CASE WHEN json_valid(t) THEN json_extract_string(t, '$.id') END AS id,
         epoch_ms(try_strptime(CASE WHEN json_valid(t) THEN json_extract_string(t, '$.createdAt')
                                    END, '%b %-d, %Y %-I:%M:%S %p')) AS event_ms,
         t AS line
  FROM ({_TWEET_SQL}) WHERE topic = 'archive')
WHERE event_ms IS NOT NULL"""

TWEET_REPLAY_OFFSETS_SQL = f"""
SELECT "offset", id, event_ms,
       CAST(trunc((event_ms - (SELECT arg_min(event_ms, "offset") FROM ({TWEET_ARCHIVE_SCAN_SQL})))
                  / 3.0) AS BIGINT) AS delay_ms
FROM ({TWEET_ARCHIVE_SCAN_SQL})"""

ARCHIVE_PROFILE_JOIN_SQL = f"""
SELECT a.id, a.userId AS "userId", a.createdAt AS "createdAt", p.name
FROM (SELECT json_extract_string(t, '$.id') AS id, json_extract_string(t, '$.userId') AS userId,
             json_extract_string(t, '$.createdAt') AS createdAt
      FROM ({_TWEET_SQL}) WHERE topic = 'archive' AND json_valid(t)) a
JOIN (SELECT json_extract_string(t, '$.id') AS pid, json_extract_string(t, '$.name') AS name
      FROM ({_TWEET_SQL}) WHERE topic = 'profiles' AND json_valid(t)) p
  ON a.userId = p.pid"""

TWEET_SKIPPED_COUNTS_SQL = f"""
SELECT kind, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.text') = 'VARCHAR'
                   AND json_type(j, '$.user') = 'OBJECT' AND json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN NULL
              WHEN json_exists(j, '$.limit') OR json_exists(j, '$.delete') THEN 'notice'
              ELSE 'missing field' END AS kind
  FROM (SELECT CASE WHEN coalesce(json_valid(t), false) THEN t END AS j
        FROM ({_TWEET_SQL}) WHERE topic = 'stream'))
WHERE kind IS NOT NULL GROUP BY kind"""

HASHTAG_TRENDS_HOURLY_SQL = f"""
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY messages DESC, tag) AS INTEGER) AS rank,
       tag, messages, authors
FROM (SELECT hour_start, tag, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT user_id) AS BIGINT) AS authors
      FROM (SELECT date_trunc('hour', "timestamp") AS hour_start, CAST(json_extract(t, '$.user.id') AS BIGINT) AS user_id,
                   unnest(list_distinct(list_transform(
                     regexp_extract_all(json_extract_string(t, '$.text'), '#([\\p{{L}}\\p{{Nd}}_]+)', 1),
                     lambda x: lower(x)))) AS tag
            FROM ({_VALID_MESSAGES_SQL}))
      GROUP BY hour_start, tag)
QUALIFY rank <= 5"""
