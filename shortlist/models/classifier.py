"""Logistic regression on a few numeric columns, with a prior on the weights so it works with any number of examples."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

INTERCEPT = "intercept"
MAX_ITERATIONS = 30


def fit_probability(
    examples: DataFrame, prior_weights: Mapping[str, float], reg_param: float = 1.0
) -> Column:
    """Fit a logistic regression and return an expression for the probability that the boolean ``label`` is true.

    ``prior_weights`` has a weight for the ``INTERCEPT`` and for each feature column, which must be non-null.
    ``reg_param`` scales the L2 penalty on deviations from the prior, whose influence shrinks with more examples. Each
    iteration of Newton's method runs one aggregation over all examples.
    """
    terms = ["1d" if name == INTERCEPT else name for name in prior_weights]
    upper_indices = np.triu_indices(len(terms))
    prior = np.array(list(prior_weights.values()), float)

    def build_probability_sql(weights: np.ndarray) -> str:
        return f"1 / (1 + exp(-({' + '.join(f'{float(w)!r}d * {term}' for w, term in zip(weights, terms))})))"

    agg_exprs = [f"sum((chance - int(label)) * {term})" for term in terms]
    agg_exprs += [
        f"sum(chance * (1 - chance) * {terms[a]} * {terms[b]})"
        for a, b in zip(*upper_indices)
    ]
    weights = np.zeros(len(terms))
    for _ in range(MAX_ITERATIONS):
        totals = (
            examples.withColumn("chance", expr(build_probability_sql(weights)))
            .selectExpr(*agg_exprs)
            .first()
        )
        gradient, hessian_upper = np.split(
            np.array([total or 0.0 for total in totals]), [len(terms)]
        )
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        step = np.linalg.solve(
            hessian + reg_param * np.eye(len(terms)),
            gradient + reg_param * (weights - prior),
        )
        weights = weights - step
        if np.abs(step).max() < 0.05:
            break
    return expr(build_probability_sql(weights))
