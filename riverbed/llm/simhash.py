"""Near-duplicate documents by SimHash fingerprints, linked with a pigeonring filter.

The 64 bits are cut into a ring of segments. If two fingerprints differ in at
most ``t`` bits, then from some segment onwards every chain of ``n`` consecutive
segments differs in at most ``n * t / segments`` bits. With ``2 t + 1`` segments
the first two of that chain must be equal, which serves as the key to join on;
the longer chains prune pairs before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.tokens import text_chunks
from riverbed.session import work_path

BITS = 64
SEED = 42

# Fingerprints that share a key are compared pair by pair up to this many.
PAIRED_BUCKET = 64


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer; zero if it has no words."""
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know only ASCII letters and white space.
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65_536))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every row of ``doc_id, text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = [simhash(t or "", shingle_words) for t in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def segment_masks(max_bits: int) -> list[int]:
    cuts = [BITS * i // (2 * max_bits + 1) for i in range(2 * max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _literal(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("bigint")


def links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the ``first`` ids of fingerprints at most ``max_bits`` apart.

    Not every pair is returned, but the linked fingerprints form the same
    components. ``groups`` has one row per distinct ``fingerprint``.
    """
    masks = segment_masks(max_bits)
    ring = len(masks)

    def chain(start: int, length: int) -> int:
        return sum({masks[(start + k) % ring] for k in range(length)})

    keys = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(_literal(chain(i, 2))).alias("bits"))
                     for i in range(ring)])
    keyed = groups.select("fingerprint", "first", F.explode(keys).alias("key")).select("fingerprint", "first", "key.*")
    shared = keyed.groupBy("start", "bits").agg(F.count("*").alias("members")).where("members > 1")
    keyed = keyed.join(shared, ["start", "bits"])

    few = keyed.where(F.col("members") <= PAIRED_BUCKET)
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    within = F.bit_count(differing) <= max_bits
    for length in range(ring - 1, 2, -1):
        masked = F.element_at(F.array(*[_literal(chain(i, length)) for i in range(ring)]), F.col("x.start") + 1)
        within = (F.bit_count(differing.bitwiseAND(masked)) <= length * max_bits // ring) & within
    paired = (few.alias("x").join(few.alias("y"), (F.col("x.start") == F.col("y.start")) & (F.col("x.bits") == F.col("y.bits"))
                                  & (F.col("x.fingerprint") < F.col("y.fingerprint")))
              .where(within).select(F.col("x.first").alias("a"), F.col("y.first").alias("b")))
    return paired.unionAll(_crowded_links(keyed.where(F.col("members") > PAIRED_BUCKET), max_bits)).distinct()


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """The same links for keys that many fingerprints share, without comparing pairs.

    Two fingerprints are at most two bits apart exactly when flipping one bit or
    none in each can give the same value. Meeting at such values costs 65 rows a
    fingerprint, however many share the key, and at most 65 can meet at one. For
    other distances, half the bits are flipped on one side and the rest on the other.
    """
    one = crowded.select("fingerprint", "first").distinct()
    half, rest = max_bits // 2, max_bits - max_bits // 2

    def flipped(df: DataFrame, times: int) -> DataFrame:
        df = df.select("first", F.col("fingerprint").alias("value"))
        flips = F.array(F.lit(0).cast("bigint"), *[_literal(1 << i) for i in range(BITS)])
        for _ in range(times):
            df = df.select("first", F.explode(F.transform(flips, lambda f: F.col("value").bitwiseXOR(f))).alias("value")).distinct()
        return df

    if half == rest:
        met = flipped(one, half).groupBy("value").agg(F.collect_list("first").alias("all")).where(F.size("all") > 1)
        return met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    return (flipped(one, half).alias("x").join(flipped(one, rest).alias("y"), "value")
            .select(F.col("x.first").alias("a"), F.col("y.first").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at
    most ``max_bits`` apart. A text without words (or null) has fingerprint zero
    and is linked like any other; rows with a null ``doc_id`` take the component of
    their fingerprint; repeated rows are each returned; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    marked, grouped = work_path(spark, "simhash-documents"), work_path(spark, "simhash-groups")
    fingerprints(docs, shingle_words).write.parquet(marked)
    rows = spark.read.parquet(marked)
    # Copies share a fingerprint, so only distinct ones are compared.
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(grouped)
    groups = spark.read.parquet(grouped)
    found = connected_components(links(groups.where("first is not null"), max_bits))
    named = (groups.join(found, groups["first"] == found["id"], "left")
             .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates: the smallest ``doc_id``.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    extra = (near_duplicates(docs.where("doc_id is not null"), **options).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(extra, docs["doc_id"] == extra["doc_id"], "left_anti")
