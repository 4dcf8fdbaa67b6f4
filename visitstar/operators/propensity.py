"""How likely a session is to end in a purchase, learned from earlier sessions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("page_views", "pages", "cart_additions", "cart_value", "seconds")


def learn_propensity(sessions: DataFrame) -> PipelineModel:
    """A model of ``purchased`` from the features of all given sessions; save it with ``write()`` for later scoring.

    The features are counts and sums with long tails, so their logarithms are used, and whether there is a cart at all.
    """
    logs = ", ".join(f"log1p(greatest(0, double({c}))) AS log_{c}" for c in FEATURES)
    steps = [
        SQLTransformer(statement=f"SELECT *, {logs}, double(cart_additions > 0) AS has_cart FROM __THIS__"),
        VectorAssembler(inputCols=[*(f"log_{c}" for c in FEATURES), "has_cart"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", regParam=1e-4),
    ]
    return Pipeline(stages=steps).fit(sessions.withColumn("label", F.col("purchased").cast("double")))


def score_propensity(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """``session_key, purchased, score``: the estimated probability of a purchase, from the features alone."""
    chance = vector_to_array("probability")
    return model.transform(sessions).select("session_key", "purchased", F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(0.0).alias("score"))
