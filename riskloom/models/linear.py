"""Saved logistic regression models, evaluated as column expressions.

Log-odds are additive, so each table computes a partial sum before the identity join. The join then
shuffles two columns instead of every feature.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr, unix_micros, zeroifnull
from pyspark.sql.types import StructField

from riskloom.errors import TrainingError
from riskloom.functions.numeric import feature_sql, without_codegen
from riskloom.functions.scores import sigmoid
from riskloom.functions.text import find_similar_column
from riskloom.sizing import collect_bounded
from riskloom.sources.tables import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Term:
    """A weight, its position in the model's feature list and its input column."""

    position: int
    weight: float
    column: StructField

    @property
    def value_sql(self) -> str:
        return feature_sql(self.column)


@dataclass(frozen=True)
class LinearModel:
    """A linear model on unscaled features. Its id and timestamp come from ``saved_models``."""

    intercept: float
    weights: Mapping[str, float]
    model_id: int = 0
    saved_micros: int = 0

    def bind(self, *dfs: DataFrame, repair_names: bool = False) -> list[list[Term]]:
        """Return the model terms for each DataFrame. Missing features are logged and treated as 0.

        With ``repair_names``, a missing feature first falls back to a similarly named column.
        """
        column_sources: dict[str, tuple[int, StructField]] = {}
        for index, df in enumerate(dfs):
            for field in df.schema:
                column_sources.setdefault(field.name, (index, field))
        terms, missing_features = [[] for _ in dfs], []
        for position, (feature, weight) in enumerate(self.weights.items()):
            name = (
                find_similar_column(feature, column_sources)
                if repair_names and feature not in column_sources
                else feature
            )
            if name in column_sources:
                index, field = column_sources[name]
                terms[index].append(Term(position, weight, field))
            else:
                missing_features.append(feature)
        if missing_features:
            log.warning(
                "Model %d finds no column for %s",
                self.model_id,
                ", ".join(missing_features),
            )
        return terms

    def partial_sum(self, terms: Sequence[Term]) -> Column:
        """Return one table's contribution to the log-odds, scaled as ``log_odds`` expects."""
        scale = self._unit
        sorted_terms = sorted(terms, key=lambda term: (term.column.name, term.weight))
        products = [
            f"{term.weight / scale!r}D * {term.value_sql}" for term in sorted_terms
        ]
        return expr(without_codegen(_balanced_sum_sql(products)))

    def log_odds(self, *partial_sums: Column | str) -> Column:
        """Combine partial sums into log-odds, treating nulls from unmatched join rows as 0."""
        return sum(map(zeroifnull, partial_sums)) * self._unit + self.intercept

    def log_odds_of(self, joined_df: DataFrame) -> Column:
        """Return the log-odds expression for an already joined DataFrame."""
        return self.log_odds(self.partial_sum(*self.bind(joined_df)))

    def probability(self, *partial_sums: Column | str) -> Column:
        return sigmoid(self.log_odds(*partial_sums))

    @property
    def _unit(self) -> float:
        """A power-of-two scale factor greater than the sum of the absolute weights.

        Dividing by it is exact and keeps large values from overflowing into ``inf - inf``.
        """
        return 2.0 ** max(
            math.frexp(math.fsum(map(abs, self.weights.values())))[1] + 1, 0
        )


def get_latest_model(saved_models_df: DataFrame) -> LinearModel:
    row = _with_micros(saved_models_df).orderBy(desc("model_id")).first()
    if row is None:
        raise TrainingError("No model has been saved")
    return _from_row(row)


def get_all_models(saved_models_df: DataFrame) -> list[LinearModel]:
    """Return all saved models in ascending id order."""
    rows = collect_bounded(_with_micros(saved_models_df), "saved models")
    if not rows:
        raise TrainingError("No model has been saved")
    return sorted(map(_from_row, rows), key=lambda model: model.model_id)


def models_to_df(spark: SparkSession, models: Sequence[LinearModel]) -> DataFrame:
    """Convert models to a DataFrame with the ``saved_models`` schema."""
    rows = (
        (m.model_id, m.saved_micros, m.intercept, list(m.weights.items()))
        for m in models
    )
    schema = (
        "model_id bigint, saved_at timestamp, intercept double, "
        "terms array<struct<feature: string, weight: double>>"
    )
    return create_local_df(spark, rows, schema)


def _with_micros(saved_models_df: DataFrame) -> DataFrame:
    return saved_models_df.withColumn("saved_at", unix_micros("saved_at"))


def _from_row(row: Row) -> LinearModel:
    weights = {term.feature: term.weight for term in row.terms}
    return LinearModel(row.intercept, weights, row.model_id, row.saved_at)


def _balanced_sum_sql(addends: Sequence[str]) -> str:
    """Build a balanced SQL sum so the expression tree stays shallow with hundreds of terms."""
    if len(addends) <= 1:
        return addends[0] if addends else "0D"
    middle = len(addends) // 2
    return f"({_balanced_sum_sql(addends[:middle])} + {_balanced_sum_sql(addends[middle:])})"
