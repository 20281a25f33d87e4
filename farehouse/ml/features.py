"""Stateless feature transforms that need no fitting and tolerate nulls and unseen values."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import union_all
from farehouse.sources.literals import create_literal_df


def with_features(
    df: DataFrame, features: Mapping[str, Column], width: int = 4096
) -> DataFrame:
    """Add a ``features`` column containing a hashed feature vector of size ``width``.

    Numeric values are used as is; strings and booleans are categorical. Feature hashing needs no
    vocabulary, regardless of cardinality. Unseen categories have no learned weight, and nulls are
    treated as 0, so numeric features should be roughly centered on 0.
    """
    inputs = {f"_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=width
    )
    return hasher.transform(df.withColumns(inputs)).drop(*inputs)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, treating null as 0."""
    return F.least(F.greatest(F.zeroifnull(value), F.lit(low)), F.lit(high))


def piecewise_linear_features(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Build piecewise linear basis features for ``value``, constant beyond the outer knots.

    Each feature is ``value`` clipped to two adjacent knots, shifted to be 0 when ``value`` is 0.
    """
    return {
        f"{name}_{i}": clip(value, low, high) - min(max(0, low), high)
        for i, (low, high) in enumerate(pairwise(knots))
    }


def with_prior(examples: DataFrame, *labels: float) -> DataFrame:
    """Append one pseudo-observation with null features per label, as in Laplace smoothing.

    The effect is negligible with enough training data, but it keeps the model well defined when a
    new market has only one observed outcome or none.
    """
    prior_rows = [{"label": label} for label in labels]
    return union_all(
        [examples, create_literal_df(examples.sparkSession, prior_rows, "label DOUBLE")]
    )
