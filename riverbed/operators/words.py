"""Word counts: running, normalized, per one-second batch and windowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import normalized_tokens, split_on_space
from riverbed.functions.time import truncate_seconds
from riverbed.operators.windows import window_count


def tokens(df: DataFrame, tokenizer: Column, keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per token; a null text gives no rows."""
    return df.select(*(keep or []), F.explode(tokenizer).alias("word"))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Running count per token, splitting on single spaces with case kept.

    Counted partially per task, so frequent words never gather in one task.
    The streaming state keeps one row per word ever seen."""
    return tokens(df, split_on_space(text)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_normalized(df: DataFrame, text: str) -> DataFrame:
    """Running count per lower-cased token split on runs of non-word characters."""
    return (tokens(df, normalized_tokens(text)).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")))


def word_count_per_batch(df: DataFrame, text: str, ts: str, seconds: int = 1) -> DataFrame:
    """Counts that restart every ``seconds``: per (batch start, token)."""
    return (tokens(df, split_on_space(text), [truncate_seconds(ts, seconds).alias("batch_start")])
              .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def windowed_word_count(df: DataFrame, text: str, ts: str, size: str,
                        slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Token counts per event-time window (tumbling or sliding), no zero rows."""
    rows = tokens(df, split_on_space(text), [ts])
    out = window_count(rows, ts, size, ["word"], "count", slide=slide, watermark=watermark)
    return out.select("window_start", "window_end", "word", "count")
