"""Sources and sinks: write-and-read round trips through files, tables and an
embedded database. The rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from riverbed.sources.files import csv_scan, csv_sink
from tests.conftest import scale_dir


def derby_url() -> str:
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"


def test_csv_latin1_round_trip_keeps_accents_and_trims(spark):
    rows = spark.createDataFrame([(1, "  Andalucía ", "Córdoba", None), (2, "Galicia", " Lugo", "Ñ")],
                                 "codigo int, comunidad string, provincia string, municipio string")
    path = tempfile.mkdtemp(prefix="csv-") + "/m"
    csv_sink(rows.coalesce(1), path, sep=";", encoding="ISO-8859-1", keep_padding=True)
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0],
               "rb").read()
    assert "Andalucía".encode("latin-1") in raw
    back = csv_scan(spark, path, "codigo int, comunidad string, provincia string, municipio string",
                    sep=";", encoding="ISO-8859-1", trim_columns=["comunidad", "provincia"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Andalucía", "Córdoba", None),
                                                         (2, "Galicia", "Lugo", "Ñ")]


def test_sync_table_resumes_after_highest_copied(spark):
    from riverbed.plans.accounts import sync_table
    src, dst = derby_url(), derby_url()
    accounts = spark.read.parquet(scale_dir() + "/accounts.parquet")
    accounts.where("id <= 100").write.jdbc(src, "ACCOUNTS", mode="overwrite")
    assert sync_table(spark, src, "ACCOUNTS", dst, "COPY", "ID") == accounts.where("id <= 100").count()
    assert sync_table(spark, src, "ACCOUNTS", dst, "COPY", "ID") == 0
    accounts.where("id > 100").write.jdbc(src, "ACCOUNTS", mode="append")
    sync_table(spark, src, "ACCOUNTS", dst, "COPY", "ID")
    copied = spark.read.jdbc(dst, "COPY")
    assert copied.count() == accounts.count() == copied.select("ID").distinct().count()


def test_bucketed_feed_drops_copies_without_a_shuffle(spark):
    import contextlib
    import io
    from riverbed.plans import votes
    from riverbed.sources.envelope import read_stored_feed, store_feed
    feed = spark.read.parquet(scale_dir() + "/ballots.parquet")
    store_feed(feed, "ballots_bucketed", 8)
    stored = read_stored_feed(spark, "ballots_bucketed", "votes")
    once = votes.ballots_from(stored)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        once.explain()
    assert "Exchange" not in plan.getvalue()
    assert once.count() == feed.dropDuplicates(["topic", "partition", "offset"]).count()
    munis = spark.read.parquet(scale_dir() + "/municipalities.parquet")
    a = votes.tally_from(stored, munis)
    b = votes.vote_tally_live(spark, scale_dir())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
