"""Price regression: repeatable splits, least-squares training, R2, model
hand-off between jobs, and scoring of tables or streams."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_percent(id_col: str, seed: int, salt: str = "") -> Column:
    """A number 0..99 that depends only on (id, seed, salt).

    Unlike ``randomSplit`` it does not depend on row order or partitioning, so
    rows sharing an id always land together and reruns are identical."""
    return F.pmod(F.xxhash64(F.col(id_col).cast("bigint"), F.lit(int(seed)), F.lit(salt)),
                  F.lit(100)).cast("int")


def assign_share(pct: Column, shares: list[tuple[str, int]]) -> Column:
    """Label from cumulative percentage ``shares`` such as [("a", 40), ("b", 60)]."""
    expr, edge = None, 0
    for name, share in shares:
        edge += share
        expr = (F.when(pct < edge, F.lit(name)) if expr is None
                else expr.when(pct < edge, F.lit(name)))
    return expr


def split_dataset(df: DataFrame, id_col: str, seed: int,
                  shares=(("history", 40), ("stream", 50), ("unlabelled", 10)),
                  part_shares=(("train", 70), ("test", 30)),
                  part_of: str = "history", label: str | None = "price",
                  label_hidden_in: str = "unlabelled") -> DataFrame:
    """Add ``split`` and ``part`` columns from hashes of (id, seed).

    Rows of ``part_of`` get a part, the others a null part; ``label`` is set to
    null in the ``label_hidden_in`` split.
    """
    split = assign_share(hash_percent(id_col, seed, "split"), list(shares))
    part = assign_share(hash_percent(id_col, seed, "part"), list(part_shares))
    out = (df.withColumn("split", split)
             .withColumn("part", F.when(F.col("split") == part_of, part)))
    if label:
        out = out.withColumn(label, F.when(F.col("split") != label_hidden_in, F.col(label)))
    return out.select("split", "part", *df.columns)


def train_regression(df: DataFrame, label: str, features: list[str]) -> PipelineModel:
    """Unregularised least squares with intercept.

    The normal-equation solver aggregates the small feature Gram matrix over
    all partitions in one pass, so training scales with rows, not memory."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_prediction",
                          solver="normal", regParam=0.0, fitIntercept=True, standardization=False)
    return Pipeline(stages=[assembler, lr]).fit(df)


def fit_from_moments(products: np.ndarray, varies: np.ndarray) -> np.ndarray:
    """Least-squares coefficients (intercept first) from the sums of products of (1, features, label).

    Features that don't vary get the coefficient zero."""
    n = products[0, 0]
    mean = products[0, 1:] / n
    spread = products[1:, 1:] - n * np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    used = np.flatnonzero(varies & (scale > 0))
    slopes = np.zeros(len(scale))
    if len(used):
        unit = scale[used]
        slopes[used] = np.linalg.lstsq(spread[np.ix_(used, used)] / np.outer(unit, unit), spread[used, -1] / unit, rcond=None)[0] / unit
    return np.concatenate([[mean[-1] - slopes @ mean[:-1]], slopes])


def product_sums(df: DataFrame, label: str, features: list[str], group: str) -> DataFrame:
    """What a least-squares fit needs to know of each ``group``: its ``rows``, ``means`` and ``products``.

    The products are those of each pair of columns (features, then the label) about
    the group's means, so values far from zero lose no digits. Rows lacking a value
    don't count. Sums of new rows can be stored beside those of earlier ones, and
    :func:`fit_sums` fits them all without reading the rows again."""
    columns = [*features, label]
    values = [F.col(c).cast("double") for c in columns]
    rows = F.count(F.lit(1))
    products = [F.covar_pop(a, b) * rows for i, a in enumerate(values) for b in values[i:]]
    return df.dropna(subset=columns).groupBy(group).agg(
        rows.alias("rows"), F.array(*[F.avg(v) for v in values]).alias("means"), F.array(*products).alias("products"))


def fit_sums(sums: DataFrame, features: list[str]) -> dict[str, float] | None:
    """Least-squares coefficients by feature, and the ``intercept``, from what :func:`product_sums` stored.

    A feature that doesn't vary gets zero. Without rows there is no fit: null."""
    size = len(features) + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows, *totals = sums.agg(F.sum("rows"), *[F.sum(F.col("rows") * F.col("means")[i]) for i in range(size)]).first()
    if not rows:
        return None
    centre = np.array(totals) / rows
    away = [F.col("means")[i] - F.lit(float(c)) for i, c in enumerate(centre)]
    merged = sums.agg(*[F.sum(F.col("products")[k] + F.col("rows") * away[i] * away[j]) for k, (i, j) in enumerate(pairs)]).first()
    matrix = np.zeros((size + 1, size + 1))
    matrix[0, 0] = rows
    for (i, j), value in zip(pairs, merged):
        matrix[i + 1, j + 1] = matrix[j + 1, i + 1] = value
    # The means of a constant differ by rounding at most.
    varies = np.diag(matrix)[1:-1] > rows * (1e-12 * centre[:-1]) ** 2
    slopes = fit_from_moments(matrix, varies)[1:]
    return {"intercept": float(centre[-1] - slopes @ centre[:-1]), **dict(zip(features, slopes.tolist()))}


def linear_prediction(model: PipelineModel, features: list[str]) -> Column:
    """The model as a native expression: intercept + sum of coefficient x feature.

    Null when any feature is null. No Python runs per row, and the same
    expression scores a table or a stream."""
    lr = model.stages[-1]
    expr = F.lit(float(lr.intercept))
    for name, coef in zip(features, lr.coefficients.toArray()):
        expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
    return expr


def r2_by_group(scored: DataFrame, label: str, prediction: str, group: str) -> DataFrame:
    """Rows and R2 = 1 - SS_res / SS_tot per group, in one aggregation pass."""
    y, p = F.col(label), F.col(prediction)
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - p) * (y - p)).alias("_ssr"),
        F.sum(y * y).alias("_syy"), F.sum(y).alias("_sy"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("rows")
    return agg.select(group, F.col("rows").cast("bigint"),
                      (F.lit(1.0) - F.try_divide(F.col("_ssr"), sst)).alias("r2"))


def save_model(model: PipelineModel, path: str) -> None:
    """Store a model for a separate scoring job (overwrites)."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
