"""Bounded samples of labelled documents, and linear models as column expressions."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
ITERATIONS = 25


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, by its id; rows without an id belong to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(text, label)`` of up to ``most`` labelled documents, chosen by a hash of the id, without ``held_out`` ones."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out).select(
        "doc_id", F.col(label).cast("double").alias("label"))
    # At most ``most`` ids and labels are broadcast, so that texts stay where they are read.
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return written(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"), "labelled")


def fit_logistic(rows: DataFrame, terms: list[Column], penalty: float, lasso: float) -> Column:
    """Probability of label 1 as an expression over the columns of ``rows``, fitted to ``label`` and ``weight``.

    ``lasso`` is the part of the penalty on absolute weights; terms whose
    weight it brings to zero are left out. With one class only, or none, the
    probability is that class's smoothed share.
    """
    totals = dict(rows.groupBy("label").agg(F.sum("weight")).collect())
    shares = [totals.get(0.0, 0.0) + 1, totals.get(1.0, 0.0) + 1]
    if not terms or min(shares) <= 1:
        return F.lit(shares[1] / sum(shares))
    features = array_to_vector(F.array(*(t.cast("double") for t in terms)))
    model = LogisticRegression(regParam=penalty, elasticNetParam=lasso, weightCol="weight", standardization=False,
                               maxIter=ITERATIONS, tol=1e-4).fit(
        rows.select(features.alias("features"), "label", "weight"))
    total = F.lit(float(model.intercept))
    for weight, term in zip(model.coefficients.toArray().tolist(), terms):
        if not math.isclose(weight, 0, abs_tol=1e-9):
            total += weight * term.cast("double")
    return 1 / (1 + F.exp(-total))
