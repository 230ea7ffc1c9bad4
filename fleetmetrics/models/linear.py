"""Linear model helpers that accept and return column expressions."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# A small ridge penalty keeps coefficients finite with collinear features or separable classes.
_RIDGE_PENALTY = 1e-3


def compute_gram_matrix(
    df: DataFrame, columns: Sequence[Column], weight: Column
) -> np.ndarray:
    """Compute the weighted Gram matrix of ``columns`` in one pass; all zeros if ``df`` is empty."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    aliased = df.select(
        weight.alias("w"), *[x.alias(f"x{i}") for i, x in enumerate(columns)]
    )
    sums = aliased.selectExpr(*[f"sum(w * x{i} * x{j})" for i, j in pairs]).first()
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = total or 0.0
    return gram


def solve_ridge(gram: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Solve a ridge regression from the Gram matrix of the features followed by the label.

    Each coefficient has its own L2 penalty, which shrinks poorly determined ones towards zero.
    """
    return np.linalg.lstsq(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])[0]


def fit_logistic(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return the probability of ``label``; 0.5 if ``df`` is empty."""
    if df.isEmpty():
        return F.lit(0.5)
    train_df = df.select(_feature_vector(features), label.cast("double").alias("label"))
    model = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(train_df)
    return 1 / (
        1 + F.exp(-weighted_sum(features, model.coefficients) - model.intercept)
    )


def yearly_fourier_terms(years: Column, harmonics: int) -> list[Column]:
    """Return the sine and cosine terms that model yearly seasonality."""
    angles = [years * (2 * math.pi * order) for order in range(1, harmonics + 1)]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def weighted_sum(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the dot product of ``features`` and ``weights``."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        F.lit(0.0),
    )


def _feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")
