"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are rates per word or character: words of a lexicon learned from
the labelled documents, such words close to a second-person pronoun, capitals,
exclamation, and letters mixed with other signs. Isotonic regression turns the
trees' output into the share of documents that are toxic at that output.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.tokens import text_chunks
from riverbed.session import work_path

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself u ur ya du dich dir dein deine euch ihr tu te toi ton ta tes vous
    votre vos tú ti tus usted ustedes vosotros""".split())

# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

PREFIXES = range(3, 8)
PRIOR = 4.0


def word_forms(word: str) -> tuple[str, bool]:
    """A lower-case word without the signs around and inside it, and whether letters were mixed with signs."""
    core = word.strip(".,;:!?\"'()[]|-")
    if core.isalpha() or not core:
        return core, False
    bare = "".join(c for c in core.translate(DISGUISES) if c.isalpha())
    return bare, any(c.isalpha() for c in core)


def units(word: str) -> list[str]:
    """What the lexicon may hold of a word: itself, and its beginnings (marked ``-``)."""
    return [word, *(word[:n] + "-" for n in PREFIXES if n < len(word))]


def _words(text: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Distinct lower-case words, the code of every word in order, and where each text begins."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(text, "")))
    offsets = words.offsets.to_numpy()
    coded = words.values.slice(offsets[0]).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]


def learn_lexicon(labelled: DataFrame, size: int = 5000) -> tuple[dict[str, tuple[int, int]], int, int]:
    """Numbers of toxic and of other documents per unit, for the ``size`` most telling units.

    ``labelled`` has ``text, label``. Also returns how many documents were toxic and not.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            names, codes, starts = _words(chunk["text"])
            forms = [units(word_forms(w)[0]) if w else [] for w in names]
            toxic, other = Counter(), Counter()
            for label, a, b in zip(chunk["label"].to_pylist(), starts, starts[1:]):
                (toxic if label else other).update({u for c in set(codes[a:b].tolist()) for u in forms[c]})
            # A unit absent from toxic documents cannot enter the lexicon, but may do so elsewhere.
            found = [*(toxic.keys() | other.keys())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([toxic[u] for u in found], pa.int64()), pa.array([other[u] for u in found], pa.int64())],
                names=["unit", "toxic", "other"])

    totals = {bool(r["label"]): r["count"] for r in labelled.groupBy("label").count().collect()}
    counts = (labelled.select("text", "label").mapInArrow(counted, "unit string, toxic bigint, other bigint")
              .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    share = totals.get(True, 0) / max(1, sum(totals.values()))
    excess = F.col("toxic") - share * (F.col("toxic") + F.col("other"))
    # Odds, unlike shares, can exceed three times the overall value however many documents are toxic.
    likelier = F.col("toxic") * F.lit(totals.get(False, 0)) > 3 * F.col("other") * F.lit(totals.get(True, 0))
    telling = (counts.where((F.col("toxic") >= 2) & (F.length("unit") > 2) & likelier)
               .orderBy(excess.desc(), "unit").limit(size))
    return {r["unit"]: (r["toxic"], r["other"]) for r in telling.collect()}, totals.get(True, 0), totals.get(False, 0)


FEATURES = ("lexicon score per word", "strongest word", "strong words per word", "strong words", "strong words near a pronoun",
            "pronouns per word", "capitals per character", "exclamation per character", "mixed words per word", "words")


def features(text: pa.Array, labels: list[int | None], lexicon: dict[str, tuple[int, int]], share: float) -> np.ndarray:
    """One row of ``FEATURES`` per text.

    A labelled text (0 or 1) must not be judged by its own label, so its own
    count is taken off the lexicon's counts first; others have None.
    """
    names, codes, starts = _words(text)
    docs = len(starts) - 1
    scores = np.zeros((3, len(names)))
    pronoun, mixed = np.zeros(len(names), bool), np.zeros(len(names), bool)
    for i, word in enumerate(names):
        word, mixed[i] = word_forms(word)
        pronoun[i] = word in SECOND_PERSON
        for toxic, other in (lexicon[u] for u in units(word) if u in lexicon):
            for k, (t, o) in enumerate(((toxic, other), (toxic, other - 1), (toxic - 1, other))):
                scores[k, i] = max(scores[k, i], math.log((t + PRIOR * share) / (t + max(o, 0) + PRIOR) / share))
    own = np.array([0 if label is None else 1 + int(label) for label in labels])
    doc = np.repeat(np.arange(docs), np.diff(starts))
    score = scores[own[doc], codes]
    strong = score > 0.6 * -math.log(share)
    near = np.zeros(len(codes), bool)
    for gap in (1, 2, 3):
        same = doc[gap:] == doc[:-gap]
        near[gap:] |= pronoun[codes[:-gap]] & same
        near[:-gap] |= pronoun[codes[gap:]] & same
    total = lambda values: np.bincount(doc, weights=values, minlength=docs)
    words = np.maximum(1, np.diff(starts))
    strongest = np.zeros(docs)
    np.maximum.at(strongest, doc[score > 0], score[score > 0])
    filled = pc.fill_null(text, "")
    chars = np.maximum(1, pc.utf8_length(filled).to_numpy(zero_copy_only=False))
    signs = lambda pattern: pc.count_substring_regex(filled, pattern).to_numpy(zero_copy_only=False) / chars
    return np.column_stack([
        total(score) / words, strongest, total(strong) / words, np.log1p(total(strong)), total(strong & near) / words,
        total(pronoun[codes]) / words, signs(r"\p{Lu}"), signs("[!?]"), total(mixed[codes]) / words, np.log1p(words)])


@dataclass
class ToxicityModel:
    lexicon: dict[str, tuple[int, int]]
    share: float
    trees: GBTClassificationModel | None
    scale: IsotonicRegressionModel | None

    def with_features(self, docs: DataFrame, column: str, label: str | None = None) -> DataFrame:
        """``docs`` with its features; rows pass through the tasks once and whole."""
        lexicon, share = self.lexicon, self.share

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                labels = chunk[label].to_pylist() if label else [None] * chunk.num_rows
                rows = features(chunk["text"], labels, lexicon, share)
                values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([*chunk.columns, values], names=[*chunk.schema.names, column])

        return docs.mapInArrow(added, docs.limit(0).withColumn(column, F.lit(None).cast("array<double>")).schema)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1; a null or empty text is scored as one without words."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.share))
        own = {name: f"toxicity {name}" for name in ("features", "vector", "raw", "probability", "prediction", "margin", "scaled")}
        trees = self.trees.copy().setFeaturesCol(own["vector"]).setRawPredictionCol(own["raw"]) \
            .setProbabilityCol(own["probability"]).setPredictionCol(own["prediction"])
        scale = self.scale.copy().setFeaturesCol(own["margin"]).setPredictionCol(own["scaled"])
        found = self.with_features(docs, own["features"]).withColumn(own["vector"], array_to_vector(F.col(own["features"])))
        found = trees.transform(found).withColumn(own["margin"], vector_to_array(own["probability"])[1])
        return scale.transform(found).withColumn(column, F.col(own["scaled"])).drop(*own.values())


def train(labelled: DataFrame, sample_docs: int = 20_000, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Fit on at most ``sample_docs`` rows of ``doc_id, text, label`` (0 or 1), picked by hash.

    A quarter of them is kept for calibration. Rows with a null label are left
    out. If only one label occurs, every score is that label's value.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    path = work_path(spark, "toxicity-sample")
    labelled.where(pick <= sample_docs / max(1, labelled.select("label").count())).write.parquet(path)
    sample = spark.read.parquet(path)
    lexicon, toxic, other = learn_lexicon(sample)
    share = toxic / max(1, toxic + other)
    if not toxic or not other:
        return ToxicityModel({}, float(bool(toxic)), None, None)
    model = ToxicityModel(lexicon, share, None, None)
    known = work_path(spark, "toxicity-features")
    model.with_features(sample, "features", "label").select("doc_id", "features", F.col("label").cast("double").alias("label")).write.parquet(known)
    rows = spark.read.parquet(known).withColumn("features", array_to_vector("features"))
    kept = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1, subsamplingRate=0.8).fit(rows.where(~kept))
    judged = model.trees.transform(rows.where(kept)).select("label", vector_to_array("probability")[1].alias("margin"))
    model.scale = IsotonicRegression(featuresCol="margin").fit(judged)
    return model
