"""Laws the queries must satisfy on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.plans import accounts, game, houses, text, votes
from tests.conftest import scale_dir


def table(spark, name, sf="sf0.01"):
    return spark.read.parquet(f"{scale_dir(sf)}/{name}.parquet")


def test_ballot_copies_sum_to_rows(spark):
    out = votes.ballot_dedup(spark, scale_dir())
    assert out.agg(F.sum("copies")).first()[0] == table(spark, "ballots").count()
    assert out.count() == out.select("partition", "offset").distinct().count()


def test_route_with_one_partition_is_zero(spark):
    out = votes.vote_partition_route(spark, scale_dir(), n=1)
    assert out.where("route <> 0").count() == 0


def test_word_counts_sum_to_spaces_plus_one(spark):
    counts = text.word_count_running(spark, scale_dir()).agg(F.sum("count")).first()[0]
    lines = text.lines_from(table(spark, "text_feed")).where(F.col("text").isNotNull())
    spaces = lines.select(
        (F.length("text") - F.length(F.regexp_replace("text", " ", "")) + 1).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert counts == spaces


def test_expansion_totals(spark):
    unpivoted = votes.results_unpivot(spark, scale_dir("sf0.001"))
    expanded = votes.ballot_expand(spark, scale_dir("sf0.001"))
    assert expanded.count() == unpivoted.agg(F.sum("votos")).first()[0]
    per = expanded.groupBy("codigo", "partido").agg(F.count("*").alias("n"), F.max("seq").alias("m"))
    joined = per.join(unpivoted, ["codigo", "partido"])
    assert joined.where("n <> votos OR m <> votos").count() == 0


def test_distinct_keys_within_five_percent(spark):
    est = {r.comunidad: r["keys"] for r in votes.ballot_distinct_keys_approx(spark, scale_dir()).collect()}
    feed = table(spark, "ballots").where("key IS NOT NULL")
    ballots = feed.select("key", F.from_json(F.col("value").cast("string"),
                                             votes.BALLOT_FIELDS).getField("Codigo").alias("codigo"))
    munis = votes.municipalities_from(table(spark, "municipalities"))
    exact = {r.comunidad: r.n for r in ballots.join(munis, "codigo").groupBy("comunidad")
             .agg(F.countDistinct("key").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_incremental_syncs_add_up(spark):
    full = accounts.account_incremental_sync(spark, scale_dir())
    mid = full.approxQuantile("id", [0.5], 0.0)[0]
    first = accounts.account_incremental_sync(spark, scale_dir(), None).where(F.col("id") <= mid)
    after = first.agg(F.max("id")).first()[0]
    second = accounts.account_incremental_sync(spark, scale_dir(), after)
    assert first.count() + second.count() == full.count()
    top = full.agg(F.max("id")).first()[0]
    assert accounts.account_incremental_sync(spark, scale_dir(), top).count() == 0
    munis = votes.municipality_incremental_sync(spark, scale_dir())
    last = munis.agg(F.max("codigo")).first()[0]
    assert votes.municipality_incremental_sync(spark, scale_dir(), last).count() == 0


def test_offset_replay_positions(spark):
    every = votes.topic_offset_replay(spark, scale_dir(), "earliest")
    assert votes.topic_offset_replay(spark, scale_dir(), "latest").count() == 0
    start = {0: 10, 3: 1_000_000}
    part = votes.topic_offset_replay(spark, scale_dir(), start)
    want = every.where(~(((F.col("partition") == 0) & (F.col("offset") < 10))
                         | (F.col("partition") == 3)))
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0


def test_online_users_bounds(spark):
    users = game.online_users_count(spark, scale_dir()).first().users
    keys = table(spark, "game_feed").where("topic = 'users' AND key IS NOT NULL") \
        .select("key").distinct().count()
    assert 0 <= users <= keys


def test_archive_rows(spark):
    arch = houses.house_sales_archive(spark, scale_dir())
    seed = table(spark, "house_listings").where("price IS NOT NULL").count()
    assert arch.where("source = 'seed'").count() == seed
    assert arch.where("source = 'stream' AND (id IS NULL OR price IS NULL)").count() == 0
    hours = arch.where("source = 'stream'").select(
        (F.unix_micros("sale_hour") % 3_600_000_000).alias("r")).distinct().collect()
    assert [r.r for r in hours] == [0]


def test_closed_windows_withhold_the_newest(spark):
    closed = houses.house_dashboard_closed_windows(spark, scale_dir())
    latest = table(spark, "house_sales").agg(F.max(F.unix_millis("timestamp"))).first()[0]
    assert closed.where(F.col("window_end") > latest).count() == 0
    assert closed.where(~F.col("line").endswith("$")).count() == 0
