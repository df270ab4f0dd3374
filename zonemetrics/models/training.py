"""Shared helpers for training, saving and scoring the linear models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

REGULARIZATION = 0.01

# Floating-point sums across partitions vary slightly between runs, so scores are rounded well above that noise.
SCORE_DECIMALS = 6


def feature_vector(feature_cols: list[str]) -> Column:
    """Assemble the given columns into a ``features`` vector."""
    return array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    ).alias("features")


def build_training_set(
    examples: DataFrame,
    feature_cols: list[str],
    label_col: str,
    prior_labels: list[float],
    weight: Column | float = 1.0,
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight``, and add a weak prior: one zero-vector example per prior label.

    The prior keeps the model well defined when the training data is empty or has only one label value.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(prior_labels)).alias("label"),
        array_to_vector(lit([0.0] * len(feature_cols))).alias("features"),
    )
    cols = [
        col(label_col).cast("double").alias("label"),
        feature_vector(feature_cols),
        lit(weight).alias("weight"),
    ]
    return examples.select(*cols).unionByName(prior.withColumn("weight", lit(1.0)))


def train_classifier(
    examples: DataFrame, feature_cols: list[str], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression to a boolean label and save it to ``model_path``, which must not already exist."""
    estimator = LogisticRegression(regParam=REGULARIZATION, family="binomial")
    estimator.fit(
        build_training_set(examples, feature_cols, label_col, [0.0, 1.0])
    ).save(model_path)


def with_probability(
    examples: DataFrame, feature_cols: list[str], model_path: str, name: str
) -> DataFrame:
    """Add column ``name`` with the saved classifier's predicted probability of the positive class."""
    scored = LogisticRegressionModel.load(model_path).transform(
        examples.select("*", feature_vector(feature_cols))
    )
    return scored.select(
        *examples.columns,
        F.round(vector_to_array("probability")[1], SCORE_DECIMALS).alias(name)
    )
