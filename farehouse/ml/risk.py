"""Logistic regression risk models for binary outcomes."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.ml.features import with_features, with_prior
from farehouse.ml.store import ModelStore
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.skew import hot_keys, salted_lookup

# Target encoding pseudo-count, which shrinks IDs with few examples toward the base rate.
PRIOR_EXAMPLES = 15


@dataclass(frozen=True)
class RiskModel:
    """Binary classifier that predicts the boolean column ``outcome`` from ``features``.

    Rider and driver IDs have too high a cardinality for one-hot encoding. Each ID column in
    ``tracked`` is instead target encoded using its smoothed outcome rate, backed by a stored lookup
    table. The lookup joins are salted on ``row_id`` to spread hot keys across tasks.
    """

    outcome: str
    features: Callable[[], Mapping[str, Column]]
    tracked: tuple[str, ...] = ()
    row_id: str | None = None

    def train(self, train_df: DataFrame, store: ModelStore) -> None:
        """Fit the model on all of ``train_df`` and save it as the store's current version."""
        labelled = train_df.withColumn("label", F.col(self.outcome).cast("double"))
        stats_dfs = map_concurrently(
            train_df.sparkSession,
            lambda id_col: store.write_table(
                id_col, _compute_outcome_stats(labelled, id_col)
            ),
            self.tracked,
        )
        labelled = self._with_records(labelled, stats_dfs, leave_own_out=True)
        # Persist because fit() scans its input twice, which would recompute the joins and hashing.
        vectors = self._with_vectors(with_prior(labelled, 0.0, 1.0)).select(
            "label", "features"
        )
        vectors.persist()
        try:
            store.save(
                LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4).fit(vectors)
            )
        finally:
            vectors.unpersist()

    def score(self, df: DataFrame, store: ModelStore) -> DataFrame:
        """Add the predicted probability as ``risk``, using the store's current model version."""
        model = store.load(LogisticRegressionModel)
        encoded = self._with_records(df, map(store.read_table, self.tracked))
        scored = model.transform(self._with_vectors(encoded))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )

    def _with_records(
        self, df: DataFrame, stats_dfs: Iterable[DataFrame], leave_own_out: bool = False
    ) -> DataFrame:
        """Add ``<id_col>_record`` target encodings. ``stats_dfs`` must be in ``tracked`` order."""
        skewed_keys = hot_keys(df, *self.tracked)
        for id_col, stats_df in zip(self.tracked, stats_dfs):
            joined = salted_lookup(df, stats_df, id_col, skewed_keys, self.row_id)
            df = joined.select(
                *df.columns, _lift(leave_own_out).alias(f"{id_col}_record")
            )
        return df

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        encodings = {
            f"{id_col}_record": F.col(f"{id_col}_record") for id_col in self.tracked
        }
        return with_features(df, {**self.features(), **encodings})


def _compute_outcome_stats(labelled: DataFrame, id_col: str) -> DataFrame:
    """Count the examples and positive labels per ID, and add the smoothed global base rate."""
    base_rate = labelled.agg(
        (F.zeroifnull(F.sum("label")) + 1) / (F.count("*") + 2)
    ).scalar()
    return (
        labelled.filter(F.isnotnull(id_col))
        .groupBy(id_col)
        .agg(F.count("*").alias("_seen"), F.sum("label").alias("_hits"))
        .withColumn("_usual", base_rate)
    )


def _lift(leave_own_out: bool) -> Column:
    """Return the log odds ratio of the joined ID's smoothed outcome rate to the base rate.

    Training must exclude each example's own label (leave-one-out) to avoid target leakage.
    """
    positives = F.col("_hits")
    total = F.col("_seen")
    base_rate = F.col("_usual")
    if leave_own_out:
        positives = positives - F.col("label")
        total = total - 1
    smoothed_rate = (positives + PRIOR_EXAMPLES * base_rate) / (total + PRIOR_EXAMPLES)
    return _log_odds(smoothed_rate) - _log_odds(base_rate)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
