"""Linear models, fitted on any number of rows and applied as plain column expressions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

log = logging.getLogger(__name__)

# Just enough ridge penalty to keep the system solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-4

# Extra regularization worth this many rows: stabilizes small samples, negligible for large ones.
_PRIOR_ROWS = 10

# Round weights and scores so that results do not depend on summation order across tasks.
_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return F.round(sum(terms, lit(self.intercept)), _DIGITS)

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column, default: LinearModel
) -> LinearModel:
    """Fit a ridge regression without an intercept, building the normal equations in one pass.

    The penalty shrinks the weights towards those of ``default``, which is returned unchanged if no
    row has a label.
    """
    train_df = df.select(*features, label.alias("label")).filter(
        col("label").isNotNull()
    )
    upper_indices = np.triu_indices(len(features), m=len(features) + 1)
    names = train_df.columns
    product_exprs = (
        f"sum(double({names[i]}) * {names[j]})" for i, j in zip(*upper_indices)
    )
    n_rows, *sums = train_df.selectExpr("count(*)", *product_exprs).first()
    if not n_rows:
        log.warning(
            "No row has a label, so the default weights stand: %s", default.weights
        )
        return default
    equations = np.zeros((len(features), len(features) + 1))
    equations[upper_indices] = sums
    gram = equations[:, :-1] + np.triu(equations[:, :-1], 1).T
    moments = equations[:, -1]
    penalty = _regularization_strength(n_rows) * np.where(
        gram.diagonal() > 0, gram.diagonal(), 1
    )
    prior = np.array([default.weights.get(name, 0) for name in features])
    return _build_rounded_model(
        features, np.linalg.solve(gram + np.diag(penalty), moments + penalty * prior)
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, default: LinearModel
) -> LinearModel:
    """Fit a logistic regression for ``label``, or return ``default`` if either class is absent."""
    n_positive, n_negative = df.agg(count_if(label), count_if(~label)).first()
    if not (n_positive and n_negative):
        log.warning(
            "The labels lack an outcome, so the default weights stand: %s",
            default.weights,
        )
        return default
    vector = array_to_vector(array(*features).cast("array<double>"))
    train_df = df.select(vector.alias("features"), label.cast("double").alias("label"))
    model = LogisticRegression(
        regParam=_regularization_strength(n_positive + n_negative), tol=1e-4
    ).fit(train_df)
    return _build_rounded_model(features, model.coefficients.toArray(), model.intercept)


def _regularization_strength(n_rows: int) -> float:
    return _RIDGE_PENALTY + _PRIOR_ROWS / n_rows


def _build_rounded_model(
    features: Sequence[str], weights: np.ndarray, intercept: float = 0.0
) -> LinearModel:
    rounded_weights = dict(zip(features, weights.round(_DIGITS).tolist()))
    return LinearModel(rounded_weights, round(intercept, _DIGITS))
