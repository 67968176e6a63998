"""Training, persistence and scoring for a logistic regression on a few bounded features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from rainledger.scratch import materialize


def smoothed_log_odds_sql(
    successes: str, trials: str, prior: str, prior_weight: float
) -> str:
    """Build SQL for the log odds of a rate, smoothed towards ``prior`` with ``prior_weight`` pseudo-trials."""
    successes = f"coalesce({successes}, 0)"
    trials = f"coalesce({trials}, 0)"
    return f"ln(({successes} + {prior_weight}D * {prior}) / ({trials} - {successes} + {prior_weight}D * (1 - {prior})))"


def train(examples: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Fit the model and save it to ``path``, which must not exist yet.

    Duplicate examples are collapsed into one row weighted by their count. One pseudo-example per class
    keeps the fit well defined when the data has only one class or is empty.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1)
    weighted_examples = materialize(
        examples.selectExpr(
            f"double({label}) AS label", *(f"double({name})" for name in features)
        )
        .toDF("label", *features)
        .union(pseudo_examples.selectExpr("double(id)", *["0D"] * len(features)))
        .groupBy("label", *features)
        .count()
    ).withColumn("features", array_to_vector(array(*features)))
    LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        weighted_examples
    ).save(path)


def probability(spark: SparkSession, features: Sequence[str], path: str) -> Column:
    """Return the saved model's probability as a native expression, so scoring stays in whole-stage codegen."""
    model = LogisticRegressionModel.read().session(spark).load(path)
    terms = (
        f"{float(weight)}D * {name}"
        for weight, name in zip(model.coefficients, features)
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
