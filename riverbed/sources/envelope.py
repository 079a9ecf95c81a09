"""Topic records ("envelopes") stored as tables.

A topic record has an optional byte key, a nullable byte value (a UTF-8
payload), its topic, partition and offset, and the producer timestamp, which is
the event time. A record is identified by (topic, partition, offset); a broker
may deliver it more than once, and the copies are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that bounds the dedup state of every stream by a watermark.
DEDUP_DELAY_SETTING = "riverbed.streaming.dedupDelay"

# Only feeds of at most this many scan splits are spread over the cluster. They
# hold about a gigabyte; shuffling the payloads of larger ones costs more than it gains.
FEW_SPLITS = 8

ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                   "offset bigint, timestamp timestamp")
RECORD_ID = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-parquet-per-table data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching table ``name`` whether it is stored as one
    parquet file or as a folder of part files. A stream over a plain file
    path would fail, and one over the parent folder would not descend into a
    folder-shaped table; the glob does both."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str,
              topics: list[str] | str | None = None,
              min_partitions: int | None = None) -> DataFrame:
    """Batch read of a topic dump, optionally restricted to some topics.

    The topic filter is a plain predicate, so it is pushed into the parquet
    scan. Payload decoding is the costly per-row work, and a parquet row group
    cannot be split, so a feed stored in fewer splits than ``min_partitions``
    (default: the cluster's cores) is spread round-robin first. A feed of more
    than ``FEW_SPLITS`` splits is read as it is.
    """
    df = only_topics(spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, name)),
                     topics)
    return spread(df, min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` tasks (default: the cluster's
    cores), repartitioning round-robin only when it has fewer and is small."""
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD layer (Spark Connect) keep the scan as it is.
        return df
    return df if current >= min(target, FEW_SPLITS + 1) else df.repartition(target)


def stream_feed(spark: SparkSession, path: str, topics: list[str] | str | None = None,
                max_files_per_trigger: int | None = None,
                file_name_glob: str | None = None) -> DataFrame:
    """Streaming read of envelope files appearing in folder ``path``.

    This is the file stand-in for a topic subscription: every new parquet file
    is a batch of records. ``file_name_glob`` selects files by name, so one
    table of a folder of tables can be streamed.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name_glob:
        reader = reader.option("pathGlobFilter", file_name_glob)
    return only_topics(reader.parquet(path), topics)


def only_topics(df: DataFrame, topics: list[str] | str | None) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        return df.where(F.col("topic") == topics)
    return df.where(F.col("topic").isin(list(topics)))


def text_of(col: Column | str) -> Column:
    """Bytes as UTF-8 text; every invalid byte sequence becomes U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def records_once(df: DataFrame, keys: list[str] | None = None,
                 watermark_delay: str | None = None,
                 event_time: str = "timestamp") -> DataFrame:
    """Keep one row per record identity, dropping redelivered copies.

    Batch: copies agree in every column, so a distinct over the columns
    selected so far (which include the record id) keeps one row per record.
    It plans as a hash aggregate on those narrow columns; select and decode
    first so the shuffle carries parsed fields, not raw payloads. Frames with
    map columns (which cannot be grouped) fall back to a distinct on the id.
    Stream: with ``watermark_delay`` (or the session setting
    ``riverbed.streaming.dedupDelay``) the seen-id state is bounded by a
    watermark on ``event_time``; copies carry their original timestamp, so the
    delay only has to exceed how late an original record can arrive. Without
    a delay, or without the time column, the state keeps every id ever seen.
    """
    keys = keys or RECORD_ID
    if df.isStreaming:
        delay = watermark_delay or df.sparkSession.conf.get(DEDUP_DELAY_SETTING, None)
        if delay and event_time in df.columns:
            return (df.withWatermark(event_time, delay)
                      .dropDuplicatesWithinWatermark(keys))
        return df.dropDuplicates(keys)
    if any(f.dataType.typeName() == "map" for f in df.schema.fields):
        return df.dropDuplicates(keys)
    return df.distinct()


def stream_time(df: DataFrame, name: str = "timestamp") -> list[str]:
    """``[name]`` on a stream (a watermark for the dedup needs the record
    time), ``[]`` in batch, where the dedup needs no time and its shuffle stays
    narrower without it."""
    return [name] if df.isStreaming else []


def copies_per_record(df: DataFrame, keys: list[str] | None = None,
                      carry: list[str] | None = None) -> DataFrame:
    """One row per record id with the number of rows carrying it.

    Copies agree in every column, so the ``carry`` columns join the grouping
    keys; that keeps the plan a hash aggregate (taking any value of a binary
    or text column would need a sort-based aggregate).
    """
    keys = keys or RECORD_ID
    return df.groupBy(*keys, *(carry or [])).agg(F.count(F.lit(1)).alias("copies"))


def replay_from(df: DataFrame, start) -> DataFrame:
    """Records yielded by a reader starting at ``start``.

    ``'earliest'`` yields every record, ``'latest'`` none of those already
    present, and a ``{partition: offset}`` map the records at or after the
    partition's offset (partitions absent from the map start at the earliest).
    """
    if start == "earliest":
        return df
    if start == "latest":
        return df.where(F.lit(False))
    if not isinstance(start, dict):
        raise ValueError("start must be 'earliest', 'latest' or a {partition: offset} map")
    if not start:
        return df
    starts = F.create_map(*[x for p, o in sorted(start.items())
                            for x in (F.lit(int(p)), F.lit(int(o)))])
    begin = F.coalesce(F.try_element_at(starts, F.col("partition")), F.lit(0))
    return df.where(F.col("offset") >= begin)


def store_feed(df: DataFrame, table: str, buckets: int, mode: str = "overwrite") -> None:
    """Store an envelope feed as a table bucketed by the record id.

    Copies of a record share (topic, partition, offset) and so land in the
    same bucket: dropping them (:func:`records_once`) then needs no shuffle,
    and neither does any later aggregation keyed by the record id. The offset
    is part of the bucket key, so one busy topic partition still spreads over
    all buckets. Pick ``buckets`` so a bucket file stays around 128-512 MB.
    """
    (df.write.mode(mode).format("parquet").bucketBy(buckets, *RECORD_ID)
       .sortBy(*RECORD_ID).saveAsTable(table))


def read_stored_feed(spark: SparkSession, table: str,
                     topics: list[str] | str | None = None) -> DataFrame:
    """A feed stored by :func:`store_feed`, keeping its bucketing (no spread:
    a repartition would discard the layout)."""
    return only_topics(spark.table(table), topics)
