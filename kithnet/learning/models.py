"""Helpers that fit on labelled rows and score all rows, with fallbacks for scarce training data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.plans.staging import materialize, materialize_measured

# Enough regularization to keep the fit well-posed with constant or collinear features.
_REGULARIZATION = 1e-4
_RIDGE = 0.01

_FOLDS = 5


def held_out(id_col: str) -> str:
    """Return a SQL predicate that selects the 20% of ids held out for model evaluation."""
    return f"pmod({id_col}, 5) = 0"


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from SQL expressions, replacing nulls with 0."""
    values_sql = ", ".join(f"ifnull(double({feature}), 0)" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values_sql})")))


def with_probability(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Add ``score``, the predicted probability of ``label``, trained on its non-null rows."""
    df, stats = _prepare_training_data(df, features, label)
    if not stats["varies"]:
        smoothed_rate = (stats["total"] + 1) / (stats["examples"] + 2)
        return df.withColumn("score", F.lit(smoothed_rate)).drop("features", "label")
    estimator = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4)
    scored = estimator.fit(df.filter("label IS NOT NULL")).transform(df)
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return scored.select(*df.columns, score).drop("features", "label")


def with_residual_correction(
    df: DataFrame, baseline: str, features: Sequence[str], target: str, fold_by: str
) -> DataFrame:
    """Add ``prediction``: ``baseline`` plus a ridge regression of its residuals on ``features``.

    The model is trained on rows where ``target`` is not null. The correction is applied only if it
    has a lower squared error than the baseline in every cross-validation fold.
    """
    df = materialize(df, "examples")
    terms = [
        f"ifnull(double({term}), 0)" for term in (*features, f"{target} - ({baseline})")
    ]
    products = (F.expr(f"sum({left} * {right})") for left in terms for right in terms)
    fold = F.expr(f"pmod(xxhash64({fold_by}), {_FOLDS})")
    fold_stats = (
        df.filter(f"{target} IS NOT NULL").groupBy(fold).agg(*products).collect()
    )
    fold_grams = [
        np.reshape(row[1:], (len(terms), len(terms))) for row in sorted(fold_stats)
    ]

    def beats_baseline(val_gram: np.ndarray) -> bool:
        coefs = np.append(
            _solve_ridge(sum(gram for gram in fold_grams if gram is not val_gram)), -1
        )
        return coefs @ val_gram @ coefs < val_gram[-1, -1]

    prediction = f"double({baseline})"
    if len(fold_grams) == _FOLDS and all(map(beats_baseline, fold_grams)):
        prediction += "".join(
            f" + {w}D * {term}" for w, term in zip(_solve_ridge(sum(fold_grams)), terms)
        )
    return df.withColumn("prediction", F.expr(prediction))


def _solve_ridge(gram: np.ndarray) -> np.ndarray:
    """Solve for the ridge weights, given a Gram matrix whose last row and column are the target."""
    xtx = gram[:-1, :-1]
    return np.linalg.solve(xtx + np.diag(_RIDGE * np.diag(xtx) + 1), gram[:-1, -1])


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, dict]:
    materialized, stats = materialize_measured(
        df.selectExpr("*", f"double({label}) AS label"),
        "examples",
        examples="count(label)",
        total="ifnull(sum(label), 0)",
        varies="min(label) < max(label)",
    )
    return with_feature_vector(materialized, features), stats
