"""Text and message-feed queries against their DuckDB statements, plus the
literal cases of the tokenizers and counters."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from riverbed.functions import text as T
from riverbed.plans import text, tweets
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (text, "word_count_running", text.WORD_COUNT_RUNNING_SQL),
    (text, "word_count_normalized_lines", text.WORD_COUNT_NORMALIZED_SQL),
    (text, "word_count_per_second", text.WORD_COUNT_PER_BATCH_SQL),
    (text, "word_count_sliding", text.WORD_COUNT_SLIDING_SQL),
    (text, "word_count_minute", text.WORD_COUNT_MINUTE_TOPIC_SQL),
    (text, "words_per_line", text.WORDS_PER_MESSAGE_SQL),
    (text, "digits_of_lines", text.DIGITS_ONLY_SQL),
    (text, "error_line_route", text.ERROR_LINE_ROUTE_SQL),
    (text, "keyed_line_table_join", text.KEYED_LINE_TABLE_JOIN_SQL),
    (tweets, "tweet_drop_malformed", tweets.TWEET_DROP_MALFORMED_SQL),
    (tweets, "tweet_ascii_text", tweets.TWEET_ASCII_TEXT_SQL),
    (tweets, "tweet_hashtag_filter", tweets.TWEET_HASHTAG_FILTER_SQL),
    (tweets, "tweet_author_join", tweets.TWEET_AUTHOR_JOIN_SQL),
    (tweets, "tweet_activity_sliding", tweets.TWEET_ACTIVITY_SLIDING_SQL),
    (tweets, "tweet_archive_scan", tweets.TWEET_ARCHIVE_SCAN_SQL),
    (tweets, "tweet_replay_offsets", tweets.TWEET_REPLAY_OFFSETS_SQL),
    (tweets, "archive_profile_join", tweets.ARCHIVE_PROFILE_JOIN_SQL),
    (tweets, "tweet_skipped_counts", tweets.TWEET_SKIPPED_COUNTS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, duck, mod, name, sql):
    assert_same_rows(getattr(mod, name)(spark, scale_dir()), duck.sql(sql))


def test_tokenizer_and_counter_literals(spark):
    rows = [("\nfirst\nsecond\n  Three  Four.Five,six\n      ",), ("",), ("a b.",), ("...",),
            (" Año, b.",), ("a  b ",), ("a1b2",), ("abc",), ("007",), ("-1.5",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(T.words_per_message("s").alias("w"), T.words_per_message("s", False).alias("u"),
                    T.normalized_tokens("s").alias("n"), T.split_on_space("s").alias("p"),
                    T.digits_only("s").alias("d")).collect()
    assert [(r.w, r.u) for r in got[:4]] == [(6, 8), (1, 1), (2, 3), (1, 2)]
    assert got[4].n == ["", "a", "o", "b"] and got[3].n == []
    assert got[5].p == ["a", "", "b", ""]
    assert [r.d for r in got[6:]] == ["12", "0", "7", "15"]


def test_key_value_and_concat_literals(spark):
    df = spark.createDataFrame([("k,a,b",), ("solo",), ("k,",)], "s string")
    k, v = T.split_key_value("s")
    got = [(r.k, r.v) for r in df.select(k.alias("k"), v.alias("v")).collect()]
    assert got == [("k", "a,b"), ("solo", "solo"), ("k", "")]
    pair = spark.createDataFrame([("a", None), ("b", "on")], "l string, r string")
    assert [r.c for r in pair.select(T.concat_values("l", "r").alias("c")).collect()] == [
        "a,null", "b,on"]


def test_hashtag_literals(spark):
    # Message texts made up for the test.
    df = spark.createDataFrame([("#DATOS hoy",), ("ver #Datos,",), ("#datosabiertos",),
                                ("#datos_x",), ("fin #datos",), ("sin tag",)], "s string")
    got = [r.h for r in df.select(T.has_hashtag("s", "datos").alias("h")).collect()]
    assert got == [True, True, False, False, True, False]


def test_fan_out_routes(spark):
    out = tweets.tweet_fan_out(spark, scale_dir())
    per = out.groupBy("partition", "offset").agg(F.count("*").alias("n"),
                                                 F.collect_set("route").alias("r"))
    assert per.where("n <> 2").count() == 0
    users = out.where("route = 'users'").limit(50).collect()
    msgs = {(r.partition, r.offset): json.loads(r.value)
            for r in out.where("route = 'msgs'").collect()}
    for u in users:
        assert json.loads(u.value) == msgs[(u.partition, u.offset)]["user"]


def test_skipped_kinds_add_up(spark):
    kinds = {r.kind: r["count"] for r in tweets.tweet_skipped_counts(spark, scale_dir()).collect()}
    feed = spark.read.parquet(scale_dir() + "/tweet_feed.parquet").where("topic = 'stream'")
    records = feed.dropDuplicates(["topic", "partition", "offset"]).count()
    kept = tweets.tweet_drop_malformed(spark, scale_dir()).count()
    assert sum(kinds.values()) + kept == records
