"""A learned default model as a benchmark for the rule-based score.

A logistic regression is trained on exactly the five unweighted terms of the
scorecard, so its coefficients say how the data would weight the same
inputs, and its held-out ranking quality (area under the ROC curve) is set
beside that of the rule-based score on the same rows.

Rows are split by a hash of the application id: the same id always lands on
the same side, every run gives the same split, and all rows are used (a
share for testing, the rest for training). Training is Spark ML's
distributed L-BFGS (one tree aggregate of gradients per iteration), and the
curve areas are Spark's distributed binary-classification metrics.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.scorecard import Scorecard

HASH_BUCKETS = 1000

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("applicants", T.LongType(), False),
    T.StructField("defaults", T.LongType(), False),
    T.StructField("auc", T.DoubleType(), True),
    T.StructField("coefficients", T.MapType(T.StringType(), T.DoubleType()), True),
])


def holdout_flag(id_col: str, test_share: float) -> Column:
    """True for the ids whose hash falls in the first ``test_share`` of the
    hash range; the assignment depends on the id only."""
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(HASH_BUCKETS))
    return bucket < F.lit(int(round(test_share * HASH_BUCKETS)))


def _auc(df: DataFrame, raw: str, n: int, d: int) -> float | None:
    """Exact area under the ROC curve (tied scores count one half); undefined
    (NULL) unless both classes occur. ``numBins=0`` keeps every distinct
    score as a curve point instead of down-sampling the curve; the points come
    from a distributed sort and per-partition cumulative counts."""
    if not 0 < d < n:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=raw, labelCol="label", metricName="areaUnderROC",
                                       numBins=0)
    return float(ev.evaluate(df))


def train_and_compare(scored: DataFrame, card: Scorecard, id_col: str = "sk_id_curr",
                      label: str = "target", score: str = "risk_score", test_share: float = 0.2,
                      reg_param: float = 0.0, max_iter: int = 100) -> DataFrame:
    """Train the logistic benchmark and compare it with the rule score.

    Returns one row per (model, split) with the row and default counts, the
    area under the ROC curve and the coefficients (the learned model's, on
    the terms' own scale, plus its intercept; the scorecard's weights for the
    rule).
    """
    spark = scored.sparkSession
    terms = card.terms()
    names = [n for n, _ in terms]
    rows = scored.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"),
        F.col(score).cast("double").alias("rule_score"),
        holdout_flag(id_col, test_share).alias("is_test"),
        *[t.cast("double").alias(n) for n, t in terms])
    # A term that is NULL on some row (no usable bureau score at all) has no
    # value to learn from; such rows are left out of both models alike.
    rows = rows.dropna(subset=names + ["rule_score"])
    features = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    train = features.where(~F.col("is_test"))
    test = features.where(F.col("is_test"))

    out = []
    counts = {r["is_test"]: (r["n"], r["d"]) for r in features.groupBy("is_test").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("long")).alias("d")).collect()}
    n_train, d_train = counts.get(False, (0, 0))
    n_test, d_test = counts.get(True, (0, 0))

    learned = None
    if n_train and 0 < (d_train or 0) < n_train:
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                   maxIter=max_iter, standardization=True).fit(train)
        coefs = {n: float(c) for n, c in zip(names, model.coefficients.toArray())}
        coefs["intercept"] = float(model.intercept)
        learned = (model, coefs)
    rule_weights = dict(zip(names, card.weights()))

    for split, part, n, d in (("train", train, n_train, d_train), ("test", test, n_test, d_test)):
        if learned is not None:
            auc = _auc(learned[0].transform(part), "rawPrediction", n, d or 0)
            out.append(("logistic_regression", split, int(n), int(d or 0), auc, learned[1]))
        auc = _auc(part, "rule_score", n, d or 0)
        out.append((f"scorecard_{card.scorecard}", split, int(n), int(d or 0), auc, rule_weights))
    return spark.createDataFrame(out, RESULT_SCHEMA)
