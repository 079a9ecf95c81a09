"""New rows of a database table as a stream, from a made-up accounts table."""

from __future__ import annotations

import json
import sqlite3

import pytest
from pyspark.sql import functions as F

from riverbed.sources.database_stream import IdRange, id_ranges
from riverbed.streaming.apps import start_account_sync


@pytest.mark.parametrize("after,last,first,parts", [(None, 10, 1, 3), (5, 6, 6, 8), (0, 100, 90, 4), (-9, 3, -8, 2)])
def test_ranges_hold_every_id_once(after, last, first, parts):
    ranges = id_ranges(after, last, first, parts)
    held = [i for r in ranges for i in range(first if r.after is None else max(first, r.after + 1), r.last + 1)]
    assert held == list(range(first, last + 1)) and len(ranges) <= parts
    assert ranges[0].after == after and ranges[-1] == IdRange(ranges[-1].after, last)


def test_a_restart_publishes_only_new_accounts(spark, tmp_path):
    source, sink = str(tmp_path / "source.db"), f"jdbc:derby:{tmp_path}/sink;create=true"

    def insert(ids):
        with sqlite3.connect(source) as db:
            db.execute("CREATE TABLE IF NOT EXISTS accounts (id INTEGER PRIMARY KEY, nombre TEXT, edad INTEGER)")
            db.executemany("INSERT INTO accounts VALUES (?, ?, ?)", [(i, f"name {i}" if i % 7 else None, i % 90) for i in ids])

    def sync():
        for query in start_account_sync(spark, "sqlite3", {"database": source}, "accounts", f"{tmp_path}/ck", f"{tmp_path}/topic", sink, "available_now"):
            query.awaitTermination()

    insert([])
    sync()
    insert(range(1, 1001))
    sync()
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 1000
    insert([1002, 5000])
    sync()
    sync()  # with nothing new in between
    records = spark.read.parquet(f"{tmp_path}/topic")
    assert records.count() == 1002 == records.select("key").distinct().count()
    row = records.where("key = '5000'").first()
    assert json.loads(row.value) == {"id": 5000, "nombre": "name 5000", "edad": 50}
    copied = spark.read.jdbc(sink, "ACCOUNTS")
    assert copied.agg(F.count("*"), F.max("id")).first()[:] == (1002, 5000)
