"""Operators on small frames built by the tests: literal cases, laws and
round trips through files and a database. All rows here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riverbed.functions.payload import drop_malformed, encode_json
from riverbed.functions.text import concat_values, split_key_value
from riverbed.operators.aggregates import running_totals, signed_counts
from riverbed.operators.changelog import latest_by_key
from riverbed.operators.joins import bag_join, interval_join, radius_join, table_table_join
from riverbed.operators.ml import split_dataset
from riverbed.operators.reshape import rekey, tagged_union, unpivot_counts

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_interval_join_walkthrough_case(spark):
    orders = spark.createDataFrame(
        [(1, at(0)), (2, at(60)), (3, at(120))], "order_id int, ots timestamp")
    ships = spark.createDataFrame(
        [(1, 42, "Nashville", at(1800)), (3, 43, "Palo Alto", at(3000)),
         (2, 44, "Late", at(60 + 7200))],
        "sid int, shipment_id int, warehouse string, sts timestamp")
    pairs = interval_join(orders, ships, "order_id", "sid", "ots", "sts", "1 hour")
    got = sorted((r.order_id, r.shipment_id, r.warehouse) for r in pairs.collect())
    assert got == [(1, 42, "Nashville"), (3, 43, "Palo Alto")]


def test_table_table_join_walkthrough_case(spark):
    loc = spark.createDataFrame([(1, "Leeds", "UK"), (2, "Sheffield", "UK"), (3, "Berlin", "DE")],
                                "warehouse_id int, city string, country string")
    size = spark.createDataFrame([(1, 16000.0), (2, 42000.0), (3, 94000.0)],
                                 "warehouse_id int, square_footage double")
    got = sorted((r.city, r.square_footage) for r in
                 table_table_join(loc, size, "warehouse_id").collect())
    assert got == [("Berlin", 94000.0), ("Leeds", 16000.0), ("Sheffield", 42000.0)]


def test_latest_by_key_tombstone_does_not_revive(spark):
    rows = spark.createDataFrame([("k", 1, "old", False), ("k", 2, None, True),
                                  ("j", 1, "x", False), (None, 3, "n", False)],
                                 "key string, o int, v string, dead boolean")
    live = latest_by_key(rows, "key", ["o"], ["v"], deleted="dead")
    assert [(r.key, r.v) for r in live.collect()] == [("j", "x")]
    flagged = latest_by_key(rows, "key", ["o"], ["v"], deleted="dead", keep_deleted=True)
    assert sorted((r.key, r.deleted) for r in flagged.collect()) == [("j", False), ("k", True)]


def test_live_counters_literal(spark):
    # login, login, sighting, tombstone
    rows = spark.createDataFrame([("users", False, at(1), 0), ("users", False, at(2), 1),
                                  ("pokemons", False, at(3), 0), ("users", True, at(4), 2)],
                                 "topic string, tombstone boolean, ts timestamp, offset long")
    from riverbed.plans.game import counter_amounts
    c = signed_counts(rows, counter_amounts()).first()
    assert (c.sightings, c.users_online) == (1, 1)
    trace = running_totals(rows, counter_amounts(), ["ts", "topic", "offset"], "ts", 2)
    assert [(r.sightings, r.users_online) for r in trace.orderBy("ts").collect()] == [
        (0, 1), (0, 2), (1, 2), (1, 1)]


def test_bag_join_is_n_times_n(spark):
    msgs = spark.createDataFrame([(i, 7) for i in range(4)] + [(9, None)], "mid int, uid int")
    authors = spark.createDataFrame([(7, "a")] * 3 + [(7, "b"), (None, "z")], "id int, name string")
    out = bag_join(msgs, authors, "uid", "id", ["id", "name"])
    assert out.count() == 4 * 4
    assert out.where("name = 'a'").count() == 12


def test_radius_join_equals_all_pairs_anywhere(spark):
    import random
    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(400)]
    pts += [(1000, 89.99, 10.0), (1001, 89.99, -170.0), (1002, 0.0, 179.99), (1003, 0.0, -179.99),
            (1004, None, 1.0)]
    ctr = [(f"c{j}", la, lo) for j, (_, la, lo) in enumerate(pts[:40] + pts[-5:-1])]
    points = spark.createDataFrame(pts, "pid int, lat double, lon double")
    centers = spark.createDataFrame(ctr, "cid string, center_lat double, center_lon double")
    got = {(r.cid, r.pid) for r in radius_join(points, centers, 800.0).collect()}
    from riverbed.functions.geo import haversine_km
    every = (points.crossJoin(centers)
             .withColumn("d", haversine_km("center_lat", "center_lon", "lat", "lon"))
             .where("d < 800"))
    assert got == {(r.cid, r.pid) for r in every.collect()}
    assert ("c41", 1003) in got or ("c42", 1002) in got


@pytest.mark.parametrize("km", [5.0, 50.0, 2500.0])
def test_radius_join_cells_lose_no_pair(spark, km):
    import random
    rnd = random.Random(int(km))
    pts = []
    for i in range(1500):
        lat = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(80, 90), rnd.uniform(-90, -85),
                          rnd.uniform(40, 41)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(179.5, 180), rnd.uniform(-180, -179.5),
                          rnd.uniform(-4, -3)])
        pts.append((i, lat, lon))
    ctr = [(f"c{i}", la, lo) for i, la, lo in pts[::25]]
    points = spark.createDataFrame(pts, "pid int, lat double, lon double")
    centers = spark.createDataFrame(ctr, "cid string, center_lat double, center_lon double")
    got = {(r.cid, r.pid) for r in radius_join(points, centers, km).collect()}
    from riverbed.functions.geo import haversine_km
    every = (points.crossJoin(centers)
             .withColumn("d", haversine_km("center_lat", "center_lon", "lat", "lon"))
             .where(F.col("d") < km))
    assert got == {(r.cid, r.pid) for r in every.collect()}


def test_split_does_not_depend_on_partitioning(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") * 3.0).alias("price"))
    a = split_dataset(rows.repartition(1), "id", 1)
    b = split_dataset(rows.repartition(7), "id", 1)
    assert a.exceptAll(b).count() == 0


def test_unpivot_cells(spark):
    wide = spark.createDataFrame([("00012", " 5 ", "", "n/d", "1.234", "0", "-3")],
                                 "codigo string, a string, b string, c string, d string, "
                                 "e string, f string")
    got = [(r.codigo, r.partido, r.votos) for r in unpivot_counts(wide, ["codigo"]).collect()]
    assert got == [("00012", "a", 5)]


def test_tagged_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    out = tagged_union({"LOCAL": a, "3RD PARTY": b})
    assert sorted((r.src, r.x) for r in out.collect()) == [("3RD PARTY", 1), ("LOCAL", 1),
                                                            ("LOCAL", 1)]


def test_drop_malformed_and_rekey(spark):
    rows = spark.createDataFrame([('{"id": 1, "text": "hola"}',), ('{"limit": 3}',), ("<html>",),
                                  ('{"id": "x", "text": "t"}',), (None,)], "value string")
    kept = drop_malformed(rows, "id bigint, text string", ["id", "text"])
    assert [(r.id, r.text) for r in kept.collect()] == [(1, "hola")]
    keyed = rekey(kept, F.col("id"), 2)
    assert keyed.first().key == "1" and keyed.rdd.getNumPartitions() == 2


# Records made up for the test, most of them deliberately malformed.
ODD_MESSAGES = [
    '{"id": 1, "text": "hola", "user": {"id": 2}}', '{"id": 1, "text": "hola", "user": {"id": 2}} x', '{"user": {"id": 2}} x', '{"user": {"id": 2}}',
    '{"id": 1, "text": 5, "user": {"id": 2}}', '{"limit": {"track": 3}}', '{"limit": {"track": 3}} x', "{'id': 1}", "[]", "", None, '{"user": "ana"}']


def test_skipped_records_are_counted_in_the_same_pass(spark, tmp_path):
    rows = spark.createDataFrame([(m,) for m in ODD_MESSAGES], "value string")
    counted = Observation("skips")
    kept = drop_malformed(rows, "id bigint, text string", ["id", "text"], counted=counted).count()
    assert counted.get == {"kept": kept, "malformed": 7, "incomplete": 3} and kept + 10 == len(ODD_MESSAGES)
    rows.write.parquet(f"{tmp_path}/in")
    stream = drop_malformed(spark.readStream.schema("value string").parquet(f"{tmp_path}/in"), "id bigint, text string", ["id", "text"], counted="skips")
    query = stream.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.recentProgress[0]["observedMetrics"]["skips"].asDict() == counted.get


def test_malformed_messages_are_not_published(spark, tmp_path):
    from riverbed.plans import tweets
    (spark.createDataFrame(list(enumerate(ODD_MESSAGES)), "offset bigint, value string")
     .selectExpr("cast(null as binary) key", "cast(value as binary) value", "'stream' topic", "0 partition", "offset", "timestamp'2026-06-01' timestamp")
     .write.parquet(f"{tmp_path}/tweet_feed.parquet"))
    routes = {(r.offset, r.route): r.value for r in tweets.tweet_fan_out(spark, str(tmp_path)).collect()}
    assert sorted(routes) == [(i, route) for i in (0, 3, 4) for route in ("msgs", "users")]
    assert all(routes[i, "msgs"] == ODD_MESSAGES[i] for i in (0, 3, 4))
    skipped = {r.kind: r["count"] for r in tweets.tweet_skipped_counts(spark, str(tmp_path)).collect()}
    assert skipped == {"malformed": 7, "notice": 1, "missing field": 3}
    assert tweets.tweet_drop_malformed(spark, str(tmp_path)).count() + sum(skipped.values()) == len(ODD_MESSAGES)


def test_encode_json_omits_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(encode_json("a", "b").alias("j")).first().j == '{"a":1}'


def test_apply_udf_vectorized_and_rowwise(spark):
    from riverbed.functions.udf import apply_udf
    df = spark.createDataFrame([("a1b2",), ("xyz",)], "s string")
    v = apply_udf(df, lambda s: s.str.replace(r"\D", "", regex=True), ["s"], "d")
    r = apply_udf(df, lambda s: "".join(ch for ch in s if ch.isdigit()), ["s"], "d",
                  vectorized=False)
    assert [x.d for x in v.collect()] == ["12", ""] == [x.d for x in r.collect()]


def test_avro_round_trip_when_available(spark):
    from riverbed.functions.avro import avro_available, decode_avro, encode_avro
    if not avro_available(spark):
        pytest.skip("spark-avro is not on the classpath")
    schema = '{"type":"record","name":"r","fields":[{"name":"x","type":"long"}]}'
    df = spark.range(3).select(encode_avro(F.struct(F.col("id").alias("x")), schema).alias("b"))
    assert [r.v.x for r in df.select(decode_avro("b", schema).alias("v")).collect()] == [0, 1, 2]


def test_kafka_options():
    from riverbed.sources.kafka import kafka_options
    o = kafka_options("h:9092", "votes", {1: 5, 0: 2}, group_prefix="recount")
    assert o["subscribe"] == "votes" and o["groupIdPrefix"] == "recount"
    assert o["startingOffsets"] == '{"votes": {"0": 2, "1": 5}}'
    assert kafka_options("h:9092", ["a", "b"], "latest", bounded=True)["endingOffsets"] == "latest"


def test_replay_from_positions(spark):
    from riverbed.sources.envelope import replay_from
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 5)], "partition int, offset long")
    assert replay_from(df, "earliest").count() == 4
    assert replay_from(df, "latest").count() == 0
    assert sorted(tuple(r) for r in replay_from(df, {1: 3}).collect()) == [(0, 0), (0, 1), (1, 5)]


def test_spread_only_widens_narrow_inputs(spark):
    from riverbed.sources.envelope import spread
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 6).rdd.getNumPartitions() == 6
    wide = spark.range(100).repartition(10)
    assert spread(wide, 6).rdd.getNumPartitions() == 10


def test_parse_once_keeps_filters_out_of_the_scan(spark):
    import contextlib
    import io
    from riverbed.functions.payload import with_json_fields
    path = tempfile.mkdtemp(prefix="po-") + "/t"
    spark.createDataFrame([('{"a": 1}',), ('{"a": null}',)], "value string").write.parquet(path)
    rows = with_json_fields(spark.read.parquet(path), "a int", []).where(F.col("a").isNotNull())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        rows.explain()
    scan = [line for line in plan.getvalue().splitlines() if "FileScan" in line][0]
    assert "from_json" not in scan
    assert [r.a for r in rows.collect()] == [1]


def test_fan_out_topic_records(spark):
    from riverbed.plans.tweets import fan_out_topic_records
    routes = spark.createDataFrame([("msgs", "{}"), ("users", "{}")], "route string, value string")
    out = {r.topic for r in fan_out_topic_records(routes, {"msgs": "t-msgs", "users": "t-users"})
           .collect()}
    assert out == {"t-msgs", "t-users"}


def test_scale_conf_sizes_partitions():
    from riverbed.session import scale_conf
    big = scale_conf(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    small = scale_conf(1 << 30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128


def test_lenient_json_accepts_folded_names_and_quoted_numbers(spark):
    from riverbed.functions.payload import decode_json, decode_json_lenient
    # Payloads made up for the test.
    rows = spark.createDataFrame(
        [('{"Codigo": 17350, "Partido": "A"}',), ('{"codigo": "17350", "PARTIDO": "B"}',),
         ('{"Codigo": 17350.0, "Partido": "C"}',), ('{"Codigo": 17350.5, "Partido": "D"}',),
         ("<html>",)], "value string")
    strict = [tuple(r.v) if r.v else None
              for r in rows.select(decode_json("value", "Codigo int, Partido string").alias("v"))
              .collect()]
    lenient = [tuple(r.v) for r in rows.select(
        decode_json_lenient("value", "Codigo int, Partido string").alias("v")).collect()]
    assert strict[:4] == [(17350, "A"), (None, None), (None, "C"), (None, "D")]
    assert lenient == [(17350, "A"), (17350, "B"), (17350, "C"), (None, "D"), (None, None)]


# Payloads made up for the test, most of them deliberately malformed.
@pytest.mark.parametrize("payload, price", [
    ('{"price": 1.5}', 1.5), (' {"price": 2} ', 2.0), ('{"price": 1.5} x', None), ('{"price": 1}{"price": 2}', None),
    ('{"price": 1},{"price": 2}', None), ("{'price': 1}", None), ('{"price": "NaN"}', None), ('{"price": NaN}', None),
    ("", None), ("[]", None), ('{"price": 1', None), ("5", None)])
def test_json_payloads_are_read_strictly(spark, payload, price):
    from riverbed.functions.payload import decode_json
    row = spark.createDataFrame([(payload,)], "value string").select(decode_json("value", "price double").alias("m")).first()
    assert (row.m and row.m.price) == price


def test_json_type_tells_text_from_numbers(spark):
    from riverbed.functions.payload import json_type
    values = ['{"a": "5"}', '{"a": 5}', '{"a": {"b": 1}}', '{"a": "{x"}', '{"b": 1}', "{"]
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(json_type("value", "a").alias("t")).collect()
    assert [r.t and r.t.split("<")[0] for r in rows] == ["STRING", "BIGINT", "OBJECT", "STRING", None, None]


def test_null_text_has_no_words(spark):
    from riverbed.functions.text import words_per_message
    assert spark.range(1).select(words_per_message(F.lit(None).cast("string")).alias("n")).first().n == 0
