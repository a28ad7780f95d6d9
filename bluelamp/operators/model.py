"""Predict whether a stop ends with an outcome from force, month, search type, ethnicity and age.

A Spark ML pipeline (string indexing, one-hot encoding, logistic regression) trains on a
deterministic 80 % of the stops and is scored on the held-out rest; the result is one row of
held-out metrics next to the majority-class baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bluelamp.functions.stops import OUTCOME

FEATURES = ("force_id", "month", "type", "officer_defined_ethnicity", "age_range")


def labelled_stops(stops: DataFrame, train_fraction: float) -> DataFrame:
    """Distinct features and labels with how many of their stops train (``train``) and test (``test``).

    Nulls are a level of their own. Equal stops are interchangeable, so only their number is split; a
    hash of the values decides how the fraction is rounded, which makes the split the same on every run.
    """
    label = (F.col("outcome_class") == OUTCOME).cast("double").alias("label")
    levels = stops.select(*[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in FEATURES], label)
    groups = levels.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).alias("n"))
    rounding = F.pmod(F.xxhash64(*FEATURES, "label"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    train = F.floor(F.col("n") * F.lit(train_fraction) + rounding)
    return groups.withColumn("train", train).withColumn("test", F.col("n") - F.col("train"))


def outcome_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot encode the features, then fit a logistic regression."""
    # One multi-column indexer counts the levels of all features in a single pass over the data.
    indexer = StringIndexer(inputCols=list(FEATURES), outputCols=[f"{c}_ix" for c in FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in FEATURES], outputCols=[f"{c}_oh" for c in FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="train", regParam=reg_param,
                            maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def outcome_class_model(stops: DataFrame, train_fraction: float = 0.8, model_path: str | None = None) -> DataFrame:
    """Train on the training split and return held-out metrics (one row), the iterations the fit took
    and whether it converged before its limit."""
    data = labelled_stops(stops, train_fraction).checkpoint()
    model = outcome_pipeline().fit(data.where(F.col("train") > 0))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    evaluator = BinaryClassificationEvaluator(labelCol="label", weightCol="test", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored.where(F.col("test") > 0))
    correct = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("test")).otherwise(0))
    metrics = scored.agg(
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
        (correct / F.sum("test")).alias("accuracy"),
        (F.sum(F.col("label") * F.col("test")) / F.sum("test")).alias("outcome_rate"),
    )
    regression = model.stages[-1]
    iterations = regression.summary.totalIterations
    return metrics.select(
        "train_rows",
        "test_rows",
        F.lit(auc).alias("auc"),
        "accuracy",
        F.greatest(F.col("outcome_rate"), 1 - F.col("outcome_rate")).alias("baseline_accuracy"),
        F.lit(iterations).alias("iterations"),
        F.lit(iterations < regression.getMaxIter()).alias("converged"),
    )
