"""Database-to-database sync of the accounts table through a stream.

Only rows whose auto-increment id exceeds the last copied id are read (the
filter is applied at the source), published keyed by id and appended to a sink
table; the highest copied id is where the next run resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.sources.envelope import read_table
from riverbed.sources.jdbc import highest_id, jdbc_incremental, merge_rows, rows_after
from riverbed.streaming.run import as_topic_records, foreach_batch

ACCOUNT_COLUMNS = ["id", "nombre", "edad"]


def account_incremental_sync(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    """Account rows with an id above ``after`` (all when None), unchanged."""
    return rows_after(read_table(spark, data_dir, "accounts"), "id", after).select(*ACCOUNT_COLUMNS)


def account_records(rows: DataFrame) -> DataFrame:
    """Account rows as topic records keyed by id with a JSON value."""
    return as_topic_records(rows, F.to_json(F.struct(*ACCOUNT_COLUMNS)), key=F.col("id"))


def sync_table(spark: SparkSession, source_url: str, source_table: str, sink_url: str,
               sink_table: str, id_col: str = "id", properties: dict | None = None) -> int:
    """One incremental copy between databases; returns the rows copied.

    Resumes after the highest id already in the sink table (created on the
    first run), so a rerun right after another copies nothing and successive
    runs add up to one full copy."""
    from riverbed.sources.jdbc import table_exists
    props = dict(properties or {})
    after = None
    if table_exists(spark, sink_url, sink_table, props):
        after = highest_id(spark, sink_url, sink_table, id_col, props)
    new_rows = jdbc_incremental(spark, source_url, source_table, id_col, after, props)
    count = new_rows.count()
    if count:
        new_rows.write.mode("append").jdbc(sink_url, sink_table, properties=props)
    return count


ACCOUNT_SCHEMA = "id bigint, nombre string, edad int"


def publish_new_accounts(rows: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None],
                         sink_url: str | None = None, sink_table: str = "ACCOUNTS", properties: dict | None = None,
                         trigger: str | None = "available_now") -> StreamingQuery:
    """Publish a stream of new account rows keyed by id and copy them to a table.

    ``publish(records, batch_id)`` takes the topic records of a micro-batch. The table
    is merged by id, so a batch that is repeated after a failure copies nothing twice;
    its records may be published again."""

    def copy(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish(account_records(batch), batch_id)
            if sink_url:
                merge_rows(batch.withColumn("deleted", F.lit(False)), sink_url, sink_table, ["id"], properties=properties)
        finally:
            batch.unpersist()

    return foreach_batch(rows, copy, checkpoint, "append", trigger)


# DuckDB statement of the expected result of a first run (no id copied yet).
ACCOUNT_INCREMENTAL_SYNC_SQL = "SELECT id, nombre, edad FROM accounts"
