"""Logistic regression that gives usable probabilities even on empty or single-class training sets."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

_MIN_PROBABILITY = 1e-6
_PRIOR_WEIGHT = 0.01
_REGULARIZATION = 0.001


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean `label_col` from numeric `feature_cols`.

    One low-weight synthetic example per class acts as a prior, so that a new shop with no examples,
    or with only one class so far, still gets finite coefficients.
    """
    observed = examples.select(
        *[col(name).cast("double") for name in [*feature_cols, label_col]],
        lit(1.0).alias("_weight")
    )
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *[lit(0.0) for _ in feature_cols], col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        labelCol=label_col, weightCol="_weight", regParam=_REGULARIZATION, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression]).fit(observed.union(prior))


def clip_probability(probability: Column) -> Column:
    """Clip a probability to lie strictly between 0 and 1."""
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = clip_probability(vector_to_array(col("probability"))[1])
    return model.transform(df).select(*df.columns, probability.alias(output_col))
