"""Database tables kept current by key, on an embedded database in the test's own process."""

from __future__ import annotations

from riverbed.operators.reshape import first_records
from riverbed.plans import game, site
from riverbed.streaming.apps import start_current_warehouses, start_online_users
from tests.conftest import scale_dir


def test_online_users_table_follows_the_feed(spark, tmp_path):
    feed = spark.read.parquet(scale_dir() + "/game_feed.parquet").where("topic = 'users'")
    feed.repartitionByRange(4, "offset").write.parquet(str(tmp_path / "feed"))
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    (query,) = start_online_users(spark, str(tmp_path / "feed"), str(tmp_path / "ckpt"), url, trigger="available_now",
                                  max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    found = {(r.user_id, r.name, r.age) for r in spark.read.jdbc(url, "ONLINE_USERS").collect()}
    wanted = game.online_users(spark, scale_dir()).collect()
    assert found == {(r.user_id, r.name, r.age) for r in wanted} and len(found) == len(wanted)


def test_warehouse_table_follows_the_feed(spark, tmp_path):
    feed = spark.read.parquet(scale_dir() + "/site_feed.parquet").where("topic like 'warehouse%'")
    feed.repartitionByRange(3, "timestamp").write.parquet(str(tmp_path / "feed"))
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    (query,) = start_current_warehouses(spark, str(tmp_path / "feed"), str(tmp_path / "ckpt"), url,
                                        trigger="available_now", max_files_per_trigger=1)
    query.awaitTermination()
    columns = ["warehouse_id", "city", "country", "square_footage"]
    found = {tuple(r) for r in spark.read.jdbc(url, "CURRENT_WAREHOUSES").select(*columns).collect()}
    assert found == {tuple(r) for r in site.warehouse_current_join(spark, scale_dir()).collect()}


def test_first_records_drops_copies(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(2, "b"), (2, "b")], "k int, v string")
    assert sorted(r.k for r in first_records(rows, 2, ["k"]).collect()) == [1, 2]
    assert first_records(rows, 9, ["k"]).count() == 2
    assert first_records(rows.limit(0), 3, ["k"]).count() == 0
