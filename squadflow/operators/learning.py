"""Model fitting on feature columns with Spark's distributed ML library.

Features are assembled into vectors and standardised inside a pipeline, so
fitting and scoring run on the executors; only model parameters (a few
coefficients or centroids) are held by the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _features(cols: Sequence[str]) -> list:
    return [
        VectorAssembler(inputCols=list(cols), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True),
    ]


def cluster(df: DataFrame, cols: Sequence[str], k: int, seed: int = 7, out: str = "cluster") -> DataFrame:
    """k-means clusters of standardised feature columns; adds ``out`` and the centre distance."""
    model = Pipeline(stages=[*_features(cols), KMeans(k=k, seed=seed, featuresCol="_features",
                                                      predictionCol=out)]).fit(df)
    scored = model.transform(df)
    centres = F.array(*[
        F.array(*[F.lit(float(x)) for x in c]) for c in model.stages[-1].clusterCenters()
    ])
    own = F.element_at(centres, F.col(out) + 1)
    squares = F.zip_with(vector_to_array("_features"), own, lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
    return scored.withColumn("centre_distance", distance).drop("_raw_features", "_features")


def classify(
    train: DataFrame, score: DataFrame, cols: Sequence[str], label: str, out: str = "predicted"
) -> DataFrame:
    """Multinomial logistic regression from ``train``; adds the predicted label to ``score``."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                            maxIter=200, regParam=1e-4)
    model = Pipeline(stages=[indexer, *_features(cols), lr]).fit(train)
    labels = model.stages[0].labels
    decoded = IndexToString(inputCol="_pred", outputCol=out, labels=labels)
    scored = decoded.transform(model.transform(score))
    return scored.drop("_label", "_raw_features", "_features", "rawPrediction", "probability", "_pred")


def regress(
    train: DataFrame, score: DataFrame, cols: Sequence[str], target: str, out: str = "predicted",
    log_target: bool = True, seed: int = 7,
) -> DataFrame:
    """Gradient-boosted trees from ``train``; adds the prediction to ``score``.

    With ``log_target`` the model learns log(1 + target), which suits
    heavy-tailed amounts such as market values.
    """
    label = F.log1p(F.col(target)) if log_target else F.col(target)
    gbt = GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                       maxIter=60, maxDepth=5, seed=seed)
    model = Pipeline(stages=[*_features(cols), gbt]).fit(train.withColumn("_label", label))
    scored = model.transform(score)
    pred = F.expm1(F.col("_pred")) if log_target else F.col("_pred")
    return scored.withColumn(out, pred).drop("_raw_features", "_features", "_pred")
