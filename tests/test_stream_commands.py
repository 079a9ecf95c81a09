"""Streams that feed tables of their own: fed in log order, each equals its batch form."""

from __future__ import annotations

import pytest
from riverbed.plans import site, tweets
from riverbed.streaming import apps
from tests.conftest import scale_dir
from tests.test_streaming import publish, same, split_table

def run_twice(name: str, start) -> None:
    """Runs a command on the first half of a feed, then again from its checkpoint on all of it."""
    folder, files = split_table(name, 4)
    for part in (files[:2], files[2:]):
        publish(part, folder)
        for query in start(folder):
            query.awaitTermination()


def test_author_pairs_equal_batch(spark, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice("tweet_feed", lambda feed: apps.start_author_pairs(spark, feed, out, checkpoint, "available_now", 1))
    assert same(spark.read.parquet(out), tweets.tweet_author_join(spark, scale_dir()))


def test_activity_windows_equal_batch(spark, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice("tweet_feed", lambda feed: apps.start_activity_panes(spark, feed, out, checkpoint, "available_now", 1))
    assert same(apps.activity_windows(spark, out), tweets.tweet_activity_sliding(spark, scale_dir()))


def test_shipped_orders_equal_batch(spark, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice("site_feed", lambda feed: apps.start_shipped_orders(spark, feed, out, checkpoint, "400 days", "available_now", 1))
    assert same(spark.read.parquet(out), site.order_shipment_within_hour(spark, scale_dir()))


def test_site_users_table_equals_batch(spark, tmp_path):
    url, checkpoint = f"jdbc:derby:{tmp_path}/db;create=true", str(tmp_path / "ckpt")
    run_twice("site_feed", lambda feed: apps.start_site_users(spark, feed, checkpoint, url, trigger="available_now", max_files_per_trigger=1))
    wanted = site.site_users_current(spark, scale_dir())
    assert same(spark.read.jdbc(url, "SITE_USERS").select(*wanted.columns), wanted)


@pytest.mark.parametrize("line, values", [
    ("shipped-orders --feed f --out o --lateness 2hours --checkpoint c", {"feed": "f", "out": "o", "lateness": "2hours"}),
    ("enriched-pageviews --feed f --out o --history h --checkpoint c", {"history": "h", "trigger": "1 second"}),
    ("site-users --feed f --jdbc-url u --checkpoint c --seconds 5", {"jdbc_url": "u", "seconds": 5.0}),
    ("account-sync --driver d --connect {} --topic-dir t --checkpoint c", {"connect": {}, "table": "accounts", "jdbc_url": None}),
])
def test_commands_take_their_options(line, values):
    args = vars(apps.command_line().parse_args(line.split()))
    assert {name: args[name] for name in values} == values
