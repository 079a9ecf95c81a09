"""Streaming runs equal batch runs: the feed is split into files consumed one
per micro-batch, the query is stopped half-way and restarted from its
checkpoint, and the final result is compared with the batch result."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riverbed.plans import game, houses, text, votes
from riverbed.sources.envelope import stream_feed
from tests.conftest import scale_dir


def split_table(name: str, parts: int) -> tuple[str, list[str]]:
    """Write the table as ``parts`` files in log order, late records included;
    returns the folder and the staged file paths (moved in one at a time by the test)."""
    table = pq.read_table(os.path.join(scale_dir(), f"{name}.parquet"))
    stage = tempfile.mkdtemp(prefix=f"stage-{name}-")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return tempfile.mkdtemp(prefix=f"in-{name}-"), files


def publish(files: list[str], folder: str) -> None:
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))
        time.sleep(0.01)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_online_users_update_mode_with_deletions(spark):
    """Update mode cannot delete rows, so deletions arrive flagged; the reader
    keeps the newest row per user and drops the deleted ones."""
    folder, files = split_table("game_feed", 4)
    publish(files, folder)
    feed = stream_feed(spark, folder, "users", max_files_per_trigger=1)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    rows = []

    def collect(batch, batch_id):
        rows.extend((batch_id, r) for r in batch.collect())

    table = game.online_users_from(feed, keep_deleted=True)
    q = (table.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(collect).trigger(availableNow=True).start())
    q.awaitTermination()
    latest = {}
    for batch_id, r in rows:
        latest[r.user_id] = r
    live = {(r.user_id, r.name, r.age, r.since) for r in latest.values() if not r.deleted}
    batch = {tuple(r) for r in game.online_users(spark, scale_dir()).collect()}
    assert live == batch


def test_enriched_pageviews_stream_in_one_batch_equals_batch(spark):
    from riverbed.plans import site
    folder, files = split_table("site_feed", 1)
    publish(files, folder)
    out = tempfile.mkdtemp(prefix="views-") + "/t"
    site.run_enriched_pageviews(spark, folder, out, tempfile.mkdtemp(prefix="ck-"),
                                tempfile.mkdtemp(prefix="hist-") + "/h")
    got = spark.read.parquet(out).select(*site.ENRICHED_COLUMNS)
    assert same(got, site.pageview_enrich(spark, scale_dir()))


def test_enriched_pageviews_restart_keeps_user_history(spark):
    """Across batches and a restart the users seen earlier stay known: views
    whose user record arrived in an earlier batch are still enriched."""
    from riverbed.plans import site
    folder, files = split_table("site_feed", 4)
    out = tempfile.mkdtemp(prefix="views-") + "/t"
    ck, hist = tempfile.mkdtemp(prefix="ck-"), tempfile.mkdtemp(prefix="hist-") + "/h"
    publish(files[:2], folder)
    site.run_enriched_pageviews(spark, folder, out, ck, hist, max_files_per_trigger=1)
    publish(files[2:], folder)
    site.run_enriched_pageviews(spark, folder, out, ck, hist, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert got.count() == \
        site.pageview_decode(spark, scale_dir()).count()
    batch = site.pageview_enrich(spark, scale_dir())
    known = got.where("userid IS NOT NULL").select("partition", "offset", "userid")
    assert known.exceptAll(batch.select("partition", "offset", "userid")).count() == 0


def test_summed_up_history_changes_no_answer(spark):
    """With a summary after every second batch, which keeps little but one record a
    user, views are enriched as with all earlier changes, across a restart too."""
    from riverbed.plans import site
    found = {}
    for name, summing in {"all": {"summed_batches": 1000}, "summed": {"summed_batches": 2, "recent_seconds": 60}}.items():
        folder, files = split_table("site_feed", 6)
        work = tempfile.mkdtemp(prefix="asof-")
        for half in (files[:3], files[3:]):
            publish(half, folder)
            site.run_enriched_pageviews(spark, folder, f"{work}/out", f"{work}/ck", f"{work}/hist", max_files_per_trigger=1, **summing)
        found[name] = spark.read.parquet(f"{work}/out")
    assert same(found["all"], found["summed"])
    assert found["all"].where("userid is not null").count() > 100
    changes = spark.read.parquet(f"{work}/hist/changes").count()
    last = spark.read.parquet(f"{work}/hist/summary/batch=5")
    assert 0 < last.count() < changes / 2


def test_vote_tally_app_starts_serves_and_stops(spark):
    from riverbed.streaming.apps import start_vote_tally, wait_or_stop
    folder, files = split_table("ballots", 2)
    publish(files, folder)
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    munis_url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    spark.read.parquet(scale_dir() + "/municipalities.parquet").write.jdbc(
        munis_url, "MUNICIPALITIES", mode="overwrite")
    queries = start_vote_tally(spark, folder, None, tempfile.mkdtemp(prefix="ck-"),
                               view="tally_app", trigger="available_now", jdbc_url=url,
                               munis_url=munis_url)
    wait_or_stop(queries, seconds=120)
    assert not any(q.isActive for q in queries)
    munis = spark.read.parquet(scale_dir() + "/municipalities.parquet")
    batch = votes.tally_from(spark.read.parquet(scale_dir() + "/ballots.parquet"), munis)
    assert same(spark.table("tally_app"), batch)
    table = spark.read.jdbc(url, "TALLY")
    assert table.count() == batch.count()


def test_decade_window_changelog_app(spark):
    from riverbed.streaming.apps import start_decade_windows, wait_or_stop
    folder, files = split_table("house_sales", 3)
    publish(files, folder)
    out = tempfile.mkdtemp(prefix="changelog-") + "/c"
    wait_or_stop(start_decade_windows(spark, folder, out, tempfile.mkdtemp(prefix="ck-"),
                                      trigger="available_now"), seconds=120)
    rows = spark.read.json(out)
    assert rows.count() > 0 and "avg_price" in rows.columns


def test_warehouse_changes_stream_equals_batch(spark):
    from riverbed.plans import site
    folder, files = split_table("site_feed", 3)
    publish(files, folder)
    rows = []

    def keep(batch, batch_id):
        rows.extend(batch.collect())

    changes = site.warehouse_join_changes_from(stream_feed(spark, folder, max_files_per_trigger=1))
    q = (changes.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ck-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    latest = {}
    for r in rows:
        latest[r.key] = r
    live = {(r.warehouse_id, r.city, r.country, r.square_footage)
            for r in latest.values() if not r.deleted}
    batch = {tuple(r) for r in site.warehouse_current_join(spark, scale_dir()).collect()}
    assert live == batch


def test_keyed_line_join_stream_equals_batch(spark):
    folder, files = split_table("text_feed", 1)
    publish(files, folder)
    out = tempfile.mkdtemp(prefix="kl-") + "/t"
    text.run_keyed_line_join(spark, folder, out, tempfile.mkdtemp(prefix="ck-"),
                             tempfile.mkdtemp(prefix="hist-") + "/h")
    got = spark.read.parquet(out).drop("batch_id")
    assert same(got, text.keyed_line_table_join(spark, scale_dir()))


def test_dashboard_append_mode_emits_closed_windows_once(spark):
    folder, files = split_table("house_sales", 4)
    publish(files, folder)
    lines = []

    def show(batch, batch_id):
        lines.extend(r.line for r in houses.dashboard_batch_lines(batch).collect())

    windows = houses.decade_windows_from(stream_feed(spark, folder, max_files_per_trigger=1),
                                         watermark="0 seconds")
    q = (windows.writeStream.outputMode("append").foreachBatch(show)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ck-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert len(lines) > 0 and all(x.endswith("$") for x in lines)


def test_dashboard_and_notice_apps(spark):
    from riverbed.streaming.apps import start_house_dashboard, start_login_notices, wait_or_stop
    houses_dir, files = split_table("house_sales", 3)
    publish(files, houses_dir)
    lines, notices = [], []
    wait_or_stop(start_house_dashboard(spark, houses_dir, tempfile.mkdtemp(prefix="ck-"), "7 hours",
                                       trigger="available_now", out=lines.append), seconds=120)
    game_dir, files = split_table("game_feed", 2)
    publish(files, game_dir)
    outbox = tempfile.mkdtemp(prefix="outbox-")

    def send(rows):
        import uuid
        with open(os.path.join(outbox, uuid.uuid4().hex), "w") as f:
            for r in rows:
                f.write(f"{r.user_id}\n")

    wait_or_stop(start_login_notices(spark, game_dir, tempfile.mkdtemp(prefix="ck-"),
                                     trigger="available_now", send=send), seconds=120)
    for name in os.listdir(outbox):
        notices.extend(open(os.path.join(outbox, name)).read().split())
    assert lines and all(x.endswith("$") for x in lines)
    assert len(notices) == game.login_notices(spark, scale_dir()).count()


def test_batch_word_counts_restart_each_batch(spark):
    from riverbed.streaming.apps import start_batch_word_count, wait_or_stop
    folder, files = split_table("text_feed", 3)
    publish(files, folder)
    out = tempfile.mkdtemp(prefix="bwc-") + "/o"
    wait_or_stop(start_batch_word_count(spark, folder, tempfile.mkdtemp(prefix="ck-"), out,
                                        trigger="available_now"), seconds=120)
    got = spark.read.parquet(out)
    assert got.select("batch_id").distinct().count() >= 1
    # Copies of a record share its timestamp, so here they arrive in one batch
    # and the per-batch counts add up to the running counts.
    total = got.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    assert same(total, text.word_count_running(spark, scale_dir()))


def test_decade_window_changelog_counts_late_sales(spark):
    """The last revision of every window equals the batch result, though sales come hours late."""
    from riverbed.streaming.apps import start_decade_windows, wait_or_stop
    folder, files = split_table("house_sales", 30)
    publish(files, folder)
    out = tempfile.mkdtemp(prefix="windows-") + "/t"
    wait_or_stop(start_decade_windows(spark, folder, out, tempfile.mkdtemp(prefix="ck-"),
                                      trigger="available_now"), seconds=300)
    batch = houses.house_price_decade_tumbling(spark, scale_dir())
    revisions = spark.read.schema(batch.schema).json(out)
    last = revisions.groupBy("decade_built", "window_start").agg(F.max("num_houses").alias("num_houses"))
    assert same(last, batch.select("decade_built", "window_start", "num_houses"))


def test_two_streams_need_a_stated_lateness(spark):
    from riverbed.operators.joins import interval_join
    side = spark.readStream.format("rate").load()
    with pytest.raises(ValueError, match="watermark"):
        interval_join(side, side, "value", "value", "timestamp", "timestamp", "1 hour")


def test_word_counts_are_printed_in_full(spark, capsys):
    from riverbed.streaming.apps import start_word_count, wait_or_stop
    folder, files = split_table("text_feed", 1)
    publish(files, folder)
    wait_or_stop(start_word_count(spark, folder, tempfile.mkdtemp(prefix="ck-"), trigger="available_now"), seconds=120)
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) > text.word_count_running(spark, scale_dir()).count()
