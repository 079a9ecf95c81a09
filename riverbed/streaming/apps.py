"""Long-running applications: start a streaming query, keep it running, stop
it on request (Ctrl-C, SIGTERM or a time limit).

    python -m riverbed.streaming.apps vote-tally --feed /landing/ballots \\
        --tables /data/election --checkpoint /shared/ckpt/tally --seconds 60

Feeds are folders where envelope parquet files land; reference tables are read
from ``--tables``. Checkpoints make a restart resume where the last run stopped.
"""

from __future__ import annotations

import argparse
import json
import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.sources.envelope import read_table, stream_feed
from riverbed.streaming.run import append_changelog, console_sink, file_sink, foreach_batch, live_view, read_changelog, upsert_sink


def _jdbc_overwrite(url: str, table: str, properties: dict | None = None):
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite").option("truncate", "true").jdbc(url, table, properties=props)

    return write


def start_vote_tally(spark: SparkSession, feed_dir: str, tables_dir: str | None, checkpoint: str,
                     view: str = "tally", trigger: str | None = "1 second",
                     jdbc_url: str | None = None, jdbc_table: str = "TALLY",
                     munis_url: str | None = None,
                     munis_table: str = "MUNICIPALITIES") -> list[StreamingQuery]:
    """The live tally as a queryable view (complete mode), and optionally as a
    database table rewritten after every micro-batch. Municipalities come from
    the database at ``munis_url`` when given, else from ``tables_dir``."""
    from riverbed.plans.votes import tally_from
    from riverbed.sources.jdbc import jdbc_scan
    if munis_url:
        raw = jdbc_scan(spark, munis_url, munis_table)
        munis = raw.toDF(*[c.lower() for c in raw.columns])
    else:
        munis = read_table(spark, tables_dir, "municipalities")
    tally = tally_from(stream_feed(spark, feed_dir, "votes"), munis)
    queries = [live_view(tally, view, "complete", f"{checkpoint}/view", trigger)]
    if jdbc_url:
        queries.append(foreach_batch(tally, _jdbc_overwrite(jdbc_url, jdbc_table),
                                     f"{checkpoint}/jdbc", "complete", trigger))
    return queries


def start_decade_windows(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                         lateness: str | None = None,
                         trigger: str | None = "1 second") -> list[StreamingQuery]:
    """Every revision of the 120-second decade windows as a JSON changelog
    (update mode). Every sale counts, however late; ``lateness`` bounds the state
    kept for old windows, at the price of dropping sales later than that."""
    from riverbed.plans.houses import decade_windows_from
    windows = decade_windows_from(stream_feed(spark, feed_dir, "houses"), watermark=lateness)
    changelog = windows.select(F.to_json(F.struct("*")).alias("value"))
    # File sinks only take append mode; each update-mode batch is appended as
    # text files of JSON lines instead.
    return [foreach_batch(changelog, lambda b, i: b.write.mode("append").text(out_dir),
                          checkpoint, "update", trigger)]


def start_house_dashboard(spark: SparkSession, feed_dir: str, checkpoint: str,
                          lateness: str, trigger: str | None = "1 second",
                          out=print) -> list[StreamingQuery]:
    """Print each 120-second decade window once it has closed (append mode:
    the watermark must pass the window end), lines of one window sorted by decade.

    A line is final, so it waits for ``lateness`` after the window's end; a sale
    that arrives even later is missing from it."""
    from riverbed.plans.houses import dashboard_batch_lines, decade_windows_from
    windows = decade_windows_from(stream_feed(spark, feed_dir, "houses"), watermark=lateness)

    def show(batch: DataFrame, batch_id: int) -> None:
        for row in dashboard_batch_lines(batch).toLocalIterator():
            out(row.line)

    return [foreach_batch(windows, show, checkpoint, "append", trigger)]


def print_notices(rows) -> None:
    """Default notice sender: one line per login on the executor's output."""
    for row in rows:
        print(f"login: {row.user_id} {row.name}")


def start_login_notices(spark: SparkSession, feed_dir: str, checkpoint: str,
                        trigger: str | None = "1 second", send=print_notices) -> list[StreamingQuery]:
    """Hand one notice (user id and name) per login to ``send``, which runs on
    the executors for each partition of a micro-batch (so notices are sent in
    parallel, never gathered in one process). The users topic has its own
    checkpointed position."""
    from riverbed.plans.game import login_notices_from

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "name").foreachPartition(send)

    notices = login_notices_from(stream_feed(spark, feed_dir, "users"))
    return [foreach_batch(notices, deliver, checkpoint, "append", trigger)]


def start_online_users(spark: SparkSession, feed_dir: str, checkpoint: str, jdbc_url: str,
                       table: str = "ONLINE_USERS", trigger: str | None = "1 second",
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The users logged in now as a database table: logins insert or replace a
    row, log-offs delete it."""
    from riverbed.plans.game import online_users_from
    users = online_users_from(stream_feed(spark, feed_dir, "users", max_files_per_trigger), keep_deleted=True)
    return [upsert_sink(users, jdbc_url, table, ["user_id"], checkpoint, column_types="user_id VARCHAR(255)",
                        trigger=trigger)]


def start_current_warehouses(spark: SparkSession, feed_dir: str, checkpoint: str, jdbc_url: str,
                             table: str = "CURRENT_WAREHOUSES", trigger: str | None = "1 second",
                             max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Warehouses with their current location and size as a database table, one
    row per record key; a warehouse that loses either side is deleted."""
    from riverbed.plans.site import warehouse_join_changes_from
    changes = warehouse_join_changes_from(stream_feed(spark, feed_dir, max_files_per_trigger=max_files_per_trigger))
    return [upsert_sink(changes, jdbc_url, table, ["key"], checkpoint, column_types="key VARCHAR(255)",
                        trigger=trigger)]


def start_site_users(spark: SparkSession, feed_dir: str, checkpoint: str, jdbc_url: str,
                     table: str = "SITE_USERS", trigger: str | None = "1 second",
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The current users of the site as a database table, one row per record key."""
    from riverbed.plans.site import site_users_from
    users = site_users_from(stream_feed(spark, feed_dir, "users", max_files_per_trigger), keep_deleted=True)
    return [upsert_sink(users, jdbc_url, table, ["user_key"], checkpoint, column_types="user_key VARCHAR(255)",
                        trigger=trigger)]


def start_author_pairs(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                       trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Messages beside every author record published with them, appended to ``out_dir``."""
    from riverbed.plans.tweets import author_pairs_from
    pairs = author_pairs_from(stream_feed(spark, feed_dir, "stream", max_files_per_trigger))
    return [file_sink(pairs, out_dir, checkpoint, trigger=trigger)]


def start_activity_panes(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                         trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Messages per author and two seconds, every revision appended to ``out_dir``;
    :func:`activity_windows` reads them as sliding windows."""
    from riverbed.plans.tweets import activity_panes
    return [append_changelog(activity_panes(stream_feed(spark, feed_dir, "stream", max_files_per_trigger)), out_dir, checkpoint, trigger)]


def activity_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages per author in sliding windows, as of the last batch of :func:`start_activity_panes`."""
    from riverbed.plans.tweets import activity_of_panes
    return activity_of_panes(read_changelog(spark, out_dir, ["pane_start", "user_id"]))


def start_shipped_orders(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, lateness: str,
                         trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Orders beside their shipments within an hour, appended to ``out_dir``. Records
    later than ``lateness`` may miss their partner."""
    from riverbed.plans.site import shipped_orders_from
    feed = stream_feed(spark, feed_dir, ["new_orders", "shipments"], max_files_per_trigger)
    return [file_sink(shipped_orders_from(feed, lateness), out_dir, checkpoint, trigger=trigger)]


def start_account_sync(spark: SparkSession, driver: str, connect: dict, table: str, checkpoint: str, topic_dir: str,
                       jdbc_url: str | None = None, trigger: str | None = "1 second") -> list[StreamingQuery]:
    """Publish new rows of a database's accounts table to the folder ``topic_dir``,
    keyed by id, and copy them to another database. A restart goes on after the last
    row published."""
    from riverbed.plans.accounts import ACCOUNT_SCHEMA, publish_new_accounts
    from riverbed.sources.database_stream import new_rows_stream

    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("append").parquet(topic_dir)

    rows = new_rows_stream(spark, driver, connect, table, ACCOUNT_SCHEMA)
    return [publish_new_accounts(rows, checkpoint, publish, jdbc_url, trigger=trigger)]


def start_word_count(spark: SparkSession, feed_dir: str, checkpoint: str,
                     trigger: str | None = "1 second") -> list[StreamingQuery]:
    """Running word counts printed in full after each batch."""
    from riverbed.operators.words import word_count
    from riverbed.plans.text import lines_from
    counts = word_count(lines_from(stream_feed(spark, feed_dir, "lines")), "text")
    return [console_sink(counts, "complete", checkpoint, trigger)]


def start_batch_word_count(spark: SparkSession, feed_dir: str, checkpoint: str, out_dir: str,
                           trigger: str | None = "1 second") -> list[StreamingQuery]:
    """Word counts that restart with every micro-batch (one per trigger
    interval): each batch's counts are appended to ``out_dir`` with the batch
    id, instead of being merged into a running total."""
    from riverbed.operators.words import word_count
    from riverbed.plans.text import lines_from

    def count(batch: DataFrame, batch_id: int) -> None:
        (word_count(lines_from(batch), "text")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append").parquet(out_dir))

    return [foreach_batch(stream_feed(spark, feed_dir, "lines"), count, checkpoint, "append",
                          trigger)]


def wait_or_stop(queries: list[StreamingQuery], seconds: float | None = None) -> None:
    """Block until every query ends, the time limit passes, or SIGINT/SIGTERM
    arrives; then stop all queries."""
    done = threading.Event()

    def stop(*_):
        done.set()

    if threading.current_thread() is threading.main_thread():
        signal.signal(signal.SIGINT, stop)
        signal.signal(signal.SIGTERM, stop)
    waited = 0.0
    while not done.is_set() and any(q.isActive for q in queries):
        done.wait(0.5)
        waited += 0.5
        if seconds is not None and waited >= seconds:
            break
    for q in queries:
        if q.isActive:
            q.stop()


def _enriched_pageviews(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    from riverbed.plans.site import start_enriched_pageviews
    return [start_enriched_pageviews(spark, args.feed, args.out, args.checkpoint, args.history, trigger=args.trigger)]


def command_line() -> argparse.ArgumentParser:
    """One command per application; ``start`` of the parsed arguments begins its queries."""
    parser = argparse.ArgumentParser(prog="riverbed.streaming.apps")
    commands = parser.add_subparsers(dest="app", required=True)

    def command(name: str, start, *required: str, feed: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(name)
        for option in (*(["--feed"] if feed else []), *required, "--checkpoint"):
            added.add_argument(option, required=True)
        added.add_argument("--seconds", type=float)
        added.add_argument("--trigger", default="1 second")
        added.set_defaults(start=start)
        return added

    tally = command("vote-tally", lambda spark, a: start_vote_tally(
        spark, a.feed, a.tables, a.checkpoint, trigger=a.trigger, jdbc_url=a.jdbc_url, munis_url=a.municipalities_jdbc_url))
    for option in ("--tables", "--jdbc-url", "--municipalities-jdbc-url"):
        tally.add_argument(option)
    command("decade-windows", lambda spark, a: start_decade_windows(spark, a.feed, a.out, a.checkpoint, trigger=a.trigger), "--out")
    command("word-count", lambda spark, a: start_word_count(spark, a.feed, a.checkpoint, a.trigger))
    command("batch-word-count", lambda spark, a: start_batch_word_count(spark, a.feed, a.checkpoint, a.out, a.trigger), "--out")
    late = {"help": "how late a record may arrive, e.g. '7 hours'", "required": True}
    command("house-dashboard", lambda spark, a: start_house_dashboard(
        spark, a.feed, a.checkpoint, a.lateness, a.trigger)).add_argument("--lateness", **late)
    command("login-notices", lambda spark, a: start_login_notices(spark, a.feed, a.checkpoint, a.trigger))
    for name, start in (("online-users", start_online_users), ("current-warehouses", start_current_warehouses), ("site-users", start_site_users)):
        command(name, lambda spark, a, start=start: start(spark, a.feed, a.checkpoint, a.jdbc_url, trigger=a.trigger), "--jdbc-url")
    for name, start in (("author-pairs", start_author_pairs), ("activity-panes", start_activity_panes)):
        command(name, lambda spark, a, start=start: start(spark, a.feed, a.out, a.checkpoint, a.trigger), "--out")
    command("shipped-orders", lambda spark, a: start_shipped_orders(
        spark, a.feed, a.out, a.checkpoint, a.lateness, a.trigger), "--out").add_argument("--lateness", **late)
    command("enriched-pageviews", _enriched_pageviews, "--out", "--history")
    accounts = command("account-sync", lambda spark, a: start_account_sync(
        spark, a.driver, a.connect, a.table, a.checkpoint, a.topic_dir, a.jdbc_url, a.trigger), "--topic-dir", feed=False)
    accounts.add_argument("--driver", required=True, help="a Python database driver, e.g. psycopg2")
    accounts.add_argument("--connect", required=True, type=json.loads, help="arguments of its connect function, as JSON")
    accounts.add_argument("--table", default="accounts")
    accounts.add_argument("--jdbc-url")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = command_line().parse_args(argv)
    from riverbed.session import build_session
    spark = build_session(app_name=f"riverbed-{args.app}")
    wait_or_stop(args.start(spark, args), args.seconds)


if __name__ == "__main__":
    main()
