"""Text feed: word counts of several kinds, per-message counters, digit
extraction, error routing and a keyed-line as-of join.

Topic ``lines`` carries free text; ``left`` carries keyed event lines
``k,rest`` and ``right`` the changes of a keyed table of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import (after_prefix, code_points, concat_values, digits_only,
                                     split_key_value, starts_with_prefix, words_per_message)
from riverbed.operators.asof import BUSY_ROWS, asof_join
from riverbed.operators.words import (windowed_word_count, word_count, word_count_normalized,
                                      word_count_per_batch)
from riverbed.sources.envelope import read_feed, records_once, stream_time, text_of


def _feed(spark, data_dir, topics=None):
    return read_feed(spark, data_dir, "text_feed", topics)


def lines_from(feed: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per line record: its text (U+FFFD for invalid bytes)."""
    extra = ["timestamp"] if with_time or feed.isStreaming else []
    rows = feed.where(F.col("topic") == "lines").select(
        "topic", "partition", "offset", *extra, text_of("value").alias("text"))
    return records_once(rows)


def line_results(feed: DataFrame, *results: Column, where: Column | None = None) -> DataFrame:
    """``partition, offset`` and ``results``, columns computed from ``text``, per line record.

    Copies are removed afterwards, so the texts themselves are never shuffled."""
    lines = feed.where(F.col("topic") == "lines").withColumn("text", text_of("value"))
    rows = lines if where is None else lines.where(where)
    return records_once(rows.select("topic", "partition", "offset", *stream_time(feed), *results)).drop("topic", *stream_time(feed))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every space-separated token over all lines, case kept."""
    return word_count(lines_from(_feed(spark, data_dir, "lines")), "text")


def word_count_normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased tokens split on runs of non-word characters."""
    return word_count_normalized(lines_from(_feed(spark, data_dir, "lines")), "text")


def normalized_count_records(counts: DataFrame) -> DataFrame:
    """Changed counts as topic records: key = word, value = the count as text."""
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def word_count_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts that restart every second of record time."""
    lines = lines_from(_feed(spark, data_dir, "lines"), with_time=True)
    return word_count_per_batch(lines, "text", "timestamp", 1).select("batch_start", "word",
                                                                       "count")


def word_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over 30-second windows every 10 seconds, on event time."""
    lines = lines_from(_feed(spark, data_dir, "lines"), with_time=True)
    return windowed_word_count(lines, "text", "timestamp", "30 seconds", "10 seconds")


def word_count_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute tumbling word counts, ready to publish as JSON."""
    lines = lines_from(_feed(spark, data_dir, "lines"), with_time=True)
    return windowed_word_count(lines, "text", "timestamp", "1 minute")


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in each line with and without trimming the collapsed text."""
    return line_results(_feed(spark, data_dir, "lines"), words_per_message("text", True).alias("words"),
                        words_per_message("text", False).alias("words_untrimmed"))


def digits_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digits of each non-null line read as a number written as text."""
    return line_results(_feed(spark, data_dir, "lines"), digits_only("text").alias("digits"),
                        where=F.col("text").isNotNull())


def error_line_route(spark: SparkSession, data_dir: str, prefix: str = "ERROR:") -> DataFrame:
    """Lines starting with ``ERROR:``: key ``ERROR``, the rest and the length."""
    return line_results(_feed(spark, data_dir, "lines"), F.lit(prefix.rstrip(":")).alias("key"),
                        after_prefix("text", prefix).alias("rest"), code_points("text").alias("length"),
                        where=starts_with_prefix("text", prefix))


def keyed_lines_from(feed: DataFrame, topic: str) -> DataFrame:
    """``k,rest`` lines of a topic re-keyed by their split key."""
    k, rest = split_key_value(text_of("value"))
    rows = feed.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "timestamp", k.alias("key"), rest.alias("rest"))
    return rows


def keyed_line_join_from(feed: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Each left line joined as of its time to the right table: ``rest,rest``
    or ``rest,null`` when the key has no table row yet."""
    events = records_once(keyed_lines_from(feed, "left")).select(
        "partition", "offset", "timestamp", "key", "rest")
    table = keyed_lines_from(feed, "right").select(
        "key", "timestamp", "offset", "partition", F.col("rest").alias("table_rest"))
    joined = asof_join(events, table, "key", ["table_rest"], event_time="timestamp",
                       change_time="timestamp", change_order=["offset", "partition"],
                       busy_rows=busy_rows)
    return joined.select("partition", "offset", "key",
                         concat_values("rest", "table_rest").alias("value"))


def keyed_line_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed event lines joined to the keyed table of lines as of each event."""
    return keyed_line_join_from(_feed(spark, data_dir, ["left", "right"]))


# DuckDB statements of the expected results, over the tables as views.
_LINES_SQL = """
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS t
    FROM text_feed WHERE topic = 'lines'"""

WORD_COUNT_RUNNING_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(t, ' ')) AS word FROM ({_LINES_SQL}) WHERE t IS NOT NULL)
GROUP BY word"""

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(CASE WHEN l = '' THEN [''] WHEN NOT regexp_matches(l, '[A-Za-z0-9_]') THEN []
                         ELSE regexp_split_to_array(regexp_replace(l, '[^A-Za-z0-9_]+$', ''),
                                                    '[^A-Za-z0-9_]+') END) AS word
      FROM (SELECT lower(t) AS l FROM ({_LINES_SQL}) WHERE t IS NOT NULL))
GROUP BY word"""

WORD_COUNT_PER_BATCH_SQL = f"""
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT date_trunc('second', "timestamp") AS batch_start,
             unnest(string_split(t, ' ')) AS word
      FROM ({_LINES_SQL}) WHERE t IS NOT NULL)
GROUP BY batch_start, word"""


def _word_windows_sql(size_ms: int, slide_ms: int) -> str:
    return f"""
SELECT window_start, window_start + {size_ms} AS window_end, word,
       CAST(count(*) AS BIGINT) AS count
FROM (SELECT (CAST(floor((epoch_us("timestamp") // 1000) / {slide_ms}) AS BIGINT) - k) * {slide_ms}
               AS window_start, word
      FROM (SELECT "timestamp", unnest(string_split(t, ' ')) AS word
            FROM ({_LINES_SQL}) WHERE t IS NOT NULL), range({size_ms // slide_ms}) r(k))
GROUP BY window_start, word"""


WORD_COUNT_SLIDING_SQL = _word_windows_sql(30_000, 10_000)
WORD_COUNT_MINUTE_TOPIC_SQL = _word_windows_sql(60_000, 60_000)

WORDS_PER_MESSAGE_SQL = f"""
SELECT "partition", "offset",
       CAST(coalesce(len(string_split(trim(regexp_replace(t, '[ ,.\\t\\n]+', ' ', 'g')), ' ')), 0) AS INTEGER)
         AS words,
       CAST(coalesce(len(string_split(regexp_replace(t, '[ ,.\\t\\n]+', ' ', 'g'), ' ')), 0) AS INTEGER)
         AS words_untrimmed
FROM ({_LINES_SQL})"""

DIGITS_ONLY_SQL = f"""
SELECT "partition", "offset",
       coalesce(nullif(regexp_replace(regexp_replace(t, '[^0-9]', '', 'g'), '^0+', ''), ''), '0')
         AS digits
FROM ({_LINES_SQL}) WHERE t IS NOT NULL"""

ERROR_LINE_ROUTE_SQL = f"""
SELECT "partition", "offset", 'ERROR' AS key, substr(t, 7) AS rest,
       CAST(length(t) AS INTEGER) AS length
FROM ({_LINES_SQL}) WHERE starts_with(t, 'ERROR:')"""

KEYED_LINE_TABLE_JOIN_SQL = """
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS t
  FROM text_feed WHERE topic IN ('left', 'right')
), split AS (
  SELECT *, CASE WHEN strpos(t, ',') > 0 THEN left(t, strpos(t, ',') - 1) ELSE t END AS k,
            CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) ELSE t END AS rest
  FROM lines
), marked AS (
  SELECT *, last_value(CASE WHEN topic = 'right' THEN {'v': rest} END IGNORE NULLS) OVER (
              PARTITION BY k ORDER BY "timestamp", CASE WHEN topic = 'right' THEN 0 ELSE 1 END,
                                      "offset", "partition"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM split
)
SELECT "partition", "offset", k AS key, rest || ',' || coalesce(cur.v, 'null') AS value
FROM marked WHERE topic = 'left'"""


def run_keyed_line_join(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        history_path: str, max_files_per_trigger: int | None = None):
    """Stream keyed lines (topics ``left`` and ``right`` of envelope files at
    ``source``) into a parquet table of joined values; the right table's
    changes are kept in ``history_path`` across restarts."""
    from riverbed.sources.envelope import stream_feed
    from riverbed.streaming.asof import append_parquet, run_history_asof
    feed = stream_feed(spark, source, ["left", "right"], max_files_per_trigger)
    q = run_history_asof(spark, feed, history_path, F.col("topic") == "right", split_key_value(text_of("value"))[0],
                         keyed_line_join_from, append_parquet(out_path), checkpoint)
    q.awaitTermination()
    return q
