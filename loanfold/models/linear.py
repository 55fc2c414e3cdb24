"""Linear and logistic models, fitted with MLlib, saved as JSON and scored as SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.files import FileSystem

# Ridge penalty strength in pseudo-observations. It stabilizes fits on small datasets and has
# little effect on large ones.
PRIOR_ROWS = 5

# Floating-point sums across partitions vary slightly between runs. Rounding the weights keeps
# them reproducible.
WEIGHT_DECIMALS = 6

# Keeps probabilities strictly between 0 and 1 in floating point.
MAX_LOG_ODDS = 25


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose features are SQL expressions that are 0 for typical or null values."""

    intercept: float
    weights: dict[str, float]

    def estimate(self, lower_bound: float, upper_bound: float) -> Column:
        """Return the linear prediction, clipped to the given bounds."""
        terms = [
            f"{weight!r}d * {_coalesce_zero(sql)}"
            for sql, weight in self.weights.items()
        ]
        weighted_sum = " + ".join([f"{self.intercept!r}d", *terms])
        return F.expr(
            f"least(greatest({weighted_sum}, {lower_bound}d), {upper_bound}d)"
        )

    def chance(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + F.exp(-self.estimate(-MAX_LOG_ODDS, MAX_LOG_ODDS)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``."""
        fs = FileSystem(spark, model_dir)
        path = f"{model_dir}/model-{len(_list_model_versions(fs, model_dir)):06d}.json"
        fs.publish_text(path, json.dumps(asdict(self), indent=2))

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return bool(_list_model_versions(FileSystem(spark, model_dir), model_dir))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load the latest model version from ``model_dir``."""
        fs = FileSystem(spark, model_dir)
        if not (versions := _list_model_versions(fs, model_dir)):
            raise FileNotFoundError(f"no model in {model_dir}")
        return cls(**json.loads(fs.read_text(f"{model_dir}/{versions[-1]}")))


def fit_logistic(df: DataFrame, label_col: str, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on a 0/1 label, using the smoothed base rate if a class is absent."""
    n, num_positives = df.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
    if num_positives in (0, n):
        return LinearModel(
            math.log((num_positives + 0.5) / (n - num_positives + 0.5)), {}
        )
    model = LogisticRegression(regParam=PRIOR_ROWS / n).fit(
        _assemble_features(df, label_col, features)
    )
    return _build_rounded_model(model.intercept, features, model.coefficients)


def fit_linear(
    df: DataFrame, label_col: str, features: Sequence[str], fallback: float
) -> LinearModel:
    """Fit a ridge regression in one pass. If ``df`` is empty, the model predicts ``fallback``."""
    n, mean, stddev = df.agg(
        F.count("*"), F.avg(label_col), F.stddev_pop(label_col)
    ).first()
    if not stddev:
        return LinearModel(mean if n else fallback, {})
    # MLlib divides the penalty by the label's standard deviation.
    regression = LinearRegression(solver="normal", regParam=stddev * PRIOR_ROWS / n)
    model = regression.fit(_assemble_features(df, label_col, features))
    return _build_rounded_model(model.intercept, features, model.coefficients)


def _assemble_features(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    values = F.expr(f"array({', '.join(map(_coalesce_zero, features))})")
    return df.select(
        array_to_vector(values).alias("features"), F.expr(f"double({label_col}) label")
    )


def _coalesce_zero(sql: str) -> str:
    return f"coalesce(double({sql}), 0d)"


def _build_rounded_model(
    intercept: float, features: Sequence[str], weights: Iterable[float]
) -> LinearModel:
    rounded_weights = (round(float(weight), WEIGHT_DECIMALS) for weight in weights)
    return LinearModel(
        round(intercept, WEIGHT_DECIMALS), dict(zip(features, rounded_weights))
    )


def _list_model_versions(fs: FileSystem, model_dir: str) -> list[str]:
    return [name for name in fs.names(model_dir) if name.startswith("model-")]
