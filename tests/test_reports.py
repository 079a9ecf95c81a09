"""Election audits and per-user, per-order, per-sensor and per-hour reports against their
DuckDB statements, on the plain tables and on literal cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.plans import election_audit, feeds, game, site, site_visits, votes
from tests.conftest import scale_dir


def test_every_ballot_is_counted_or_set_aside(spark):
    records = spark.read.parquet(scale_dir() + "/ballots.parquet").select("topic", "partition", "offset").distinct().count()
    counted = votes.vote_tally_live(spark, scale_dir()).agg(F.sum("votos")).first()[0]
    assert election_audit.vote_uncounted_ballots(spark, scale_dir()).count() + counted == records


def test_reasons_of_uncounted_ballots(spark):
    # Ballots made up for this test.
    values = [None, b"\xff", b"[1]", b"{} x", b"{}", b'{"codigo": 1}', b'{"Codigo": "1"}', b'{"Codigo": 1.5}',
              b'{"Codigo": 9}', b'{"Codigo": 1}', b'{"Codigo": 1, "Partido": null}']
    feed = spark.createDataFrame([(None, v, "votes", 0, i) for i, v in enumerate(values)],
                                 "key binary, value binary, topic string, partition int, offset bigint") \
        .withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    munis = spark.createDataFrame([(1, "a", "b", "c")], "codigo int, comunidad string, provincia string, municipio string")
    found = election_audit.uncounted_from(feed.unionAll(feed), munis).orderBy("offset").collect()
    assert [r.reason for r in found] == ["malformed"] * 4 + ["no_code"] * 4 + ["unknown_municipality"]


@pytest.mark.parametrize("party,column", [("UNIÓN RURAL", "union_rural"), ("P.L.", "p_l"), ("¡!", None), (None, None)])
def test_party_column(party, column):
    assert election_audit.party_column(party) == column


def test_visits_split_after_more_than_half_an_hour(spark):
    # Views made up for this test: minutes after midnight, user and page.
    views = [(0, "a", "p1"), (30, "a", "p2"), (61, "a", ""), (61, "b", "p1"), (60 * 5, "a", "p1"), (60 * 5 + 29, "a", "p1"), (62, "", "p1")]
    feed = spark.createDataFrame([(i, m, f"1,{u},{p}") for i, (m, u, p) in enumerate(views)], "offset bigint, m int, v string").selectExpr(
        "'pageviews' topic", "0 partition", "offset", "timestamp_seconds(m * 60) timestamp", "cast(v as binary) value", "cast(null as binary) key")
    found = site_visits.sessions_of_buckets(site_visits.view_buckets(feed)).withColumn("from", F.unix_seconds("session_start") / 60)
    assert sorted((r.userid, r["from"], r.views, r.pages, r.entry_page, r.exit_page) for r in found.collect()) == [
        ("a", 0, 2, 2, "p1", "p2"), ("a", 61, 1, 0, None, None), ("a", 300, 2, 1, "p1", "p1"), ("b", 61, 1, 1, "p1", "p1")]


def test_user_history_agrees_with_the_current_table(spark):
    history = site_visits.site_user_history(spark, scale_dir()).where("valid_to is null")
    current = site.site_users_current(spark, scale_dir()).select("user_key", "registertime", "gender", "regionid", "userid", F.col("since").alias("valid_from"))
    assert history.select(*current.columns).exceptAll(current).count() == 0 == current.exceptAll(history.select(*current.columns)).count()


def test_seats_go_to_the_highest_averages(spark):
    totals = spark.createDataFrame([("x", "a", 100), ("x", "b", 50), ("x", "c", 50), ("x", "d", 0), ("y", "a", 7)], "p string, name string, n bigint")
    seats = election_audit.highest_averages(totals, "name", "n", F.when(F.col("p") == "x", 3).otherwise(2), ["p"])
    assert sorted(tuple(r) for r in seats.collect()) == [("x", "a", 2), ("x", "b", 1), ("y", "a", 2)]


def test_hourly_load_counts_moments_not_logins(spark):
    # Records made up for this test: seconds, user, and whether it is a login.
    records = [(0, "a", True), (10, "b", True), (10, "a", False), (20, "a", True), (30, "c", True), (30, "c", False), (40, "b", False), (9000, "d", False)]
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(records)], "offset bigint, s int, u string, login boolean").selectExpr(
        "'users' topic", "0 partition", "offset", "timestamp_seconds(s) timestamp", "cast(u as binary) key", "if(login, cast('{}' as binary), null) value")
    found = game.online_hourly_from(feed).selectExpr("unix_seconds(hour_start)", "peak_users", "unix_seconds(peak_time)", "avg_users").collect()
    assert sorted(tuple(r) for r in found) == [(0, 2, 20, (10 + 30 + 3580) / 3600), (3600, 1, 3600, 1), (7200, 1, 7200, 1)]


def test_percentiles_are_exact_in_ranges_of_any_width(spark):
    values = {None: [0] * 90 + list(range(1, 11)), "a": [7], "b": [i * i for i in range(1000)]}
    rows = spark.createDataFrame([((k, "x"), v) for k, vs in values.items() for v in vs], "g struct<k: string, x: string>, v bigint")
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    for width in (1, 100, 1 << 20):
        found = {r.g.k: (r.p99, r.p999) for r in feeds.exact_percentiles(counts, "g", "v", {"p99": "0.99", "p999": "0.999"}, width).collect()}
        assert found == {k: tuple(vs[-(-len(vs) * share // 1000) - 1] for share in (990, 999)) for k, vs in values.items()}


def test_lateness_report_gathers_no_topic_in_one_task(spark):
    plan = feeds.feed_lateness_report(spark, scale_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan
