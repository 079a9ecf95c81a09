"""Mixing sources to target weights, cut at exact word budgets.

Within a source, documents are put in a random but repeatable order by hash.
Running totals of their sizes then say which documents fit the source's budget,
and how many full passes over the source come first when the budget exceeds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import work_path

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order (null last) take the weights in turn and divide
    ``share`` of all words by them. No target exceeds ``most`` times its source;
    what that frees goes to the other sources by weight. The sources that end at
    their limit are those with the smallest limit per weight, so sorting by that
    ratio finds them in one pass. One row per source passes through one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    # The level is the words per unit of weight if exactly the earlier sources
    # are at their limits; a source is at its limit when the level reaches it.
    return (sizes.select("source", "source_size", turn.alias("turn"), weight.alias("weight"), limit.alias("limit"))
            .withColumn("wanted", F.sum("source_size").over(everything) * share)
            .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
            .withColumn("free", F.col("level") * F.col("weight") < F.col("limit"))
            .withColumn("common", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "turn", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("free"), F.col("common") * F.col("weight")).otherwise(F.col("limit")).alias("target")))


def document_order(doc_id: str = "doc_id") -> Column:
    return F.xxhash64(doc_id, F.lit("mixing order"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each row of ``doc_id, text, source``.

    Returns ``doc_id, source, size, source_size, target, taken``. ``taken`` counts
    repeats: a document is taken whole once per full pass over its source, and
    the last one that fits the rest of the budget may be taken in part. A null
    text has no words, null sources form one source, repeated rows count each,
    and an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    # Only ids and sizes are kept, so that texts are read and counted once.
    path = work_path(spark, "mixing-sizes")
    (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
     .write.parquet(path))
    # A source may hold most rows, so its running total is built from the totals
    # of hash ranges, several for each task.
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = document_order()
    sized = spark.read.parquet(path).withColumn("order", order).withColumn("range", F.floor((order / F.lit(2.0**64) + 0.5) * ranges))
    totals = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    placed = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "range", "range_start", "source_size", "target"))
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("range_start") - F.col("inside")
    return (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
            .join(placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
            .select("d.doc_id", "d.source", "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix holds them: absent, once, or repeated.

    Texts stay whole: one taken in part is kept whole, so a source exceeds its
    target by less than one document. Documents without words are kept once.
    Rows with equal ids share one decision.
    """
    taken = mix(docs, **options)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    decided = taken.groupBy("doc_id").agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (decided.alias("m").join(rows.alias("d"), F.col("m.doc_id").eqNullSafe(F.col("d.doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))
