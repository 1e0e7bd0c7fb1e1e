"""Block bootstrap confidence intervals for ROC AUC, resampling days since fraud clusters in time.

Each resample is represented as per-day weights, so no rows are copied. Each task scans one range
partition of the sorted scores and counts its concordant pairs for all resamples at once; Spark
then adds the pairs that span partitions.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    min_by,
    percentile,
    struct,
    try_divide,
    when,
)

from riskloom.evaluation.cases import MODEL, read_cases
from riskloom.functions.clock import DAY, period_no
from riskloom.operators.roc import SCORE, class_counts
from riskloom.sizing import collect_bounded
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import materialize

NUM_RESAMPLES = 400
# Scores per chunk. Bounds the size of each task's score-by-day and score-by-resample matrices.
SCORES_PER_STEP = 1_000

_RANGE_SCHEMA = (
    f"{MODEL} bigint, lowest_score double, resample bigint, "
    "wins double, frauds double, legit double"
)


@dataclass(frozen=True)
class DayResampler:
    """Draws identical bootstrap resamples in every task. Resample 0 is the original data."""

    days: Mapping[int, list[int]]
    resamples: int
    seed: int

    def weights(self, model_id: int) -> np.ndarray:
        """Return how often each of a model's days (rows) is drawn in each resample (columns)."""
        num_days = len(self.days[model_id])
        rng = np.random.default_rng(self.seed)
        draws = rng.multinomial(
            num_days, np.full(num_days, 1 / num_days), self.resamples
        )
        return np.vstack([np.ones(num_days), draws]).T

    def summarize_range(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a sorted partition's weighted concordance and class counts per model/resample."""
        totals = defaultdict(lambda: np.zeros((3, self.resamples + 1)))
        min_scores, weights = {}, {}
        for model_id, scores in _steps(batches):
            if model_id not in min_scores:
                min_scores[model_id] = scores[SCORE][0].as_py()
                weights[model_id] = self.weights(model_id)
            frauds, legit = (
                self._counts_by_day(model_id, scores["by_day"]) @ weights[model_id]
            )
            legit_below = totals[model_id][2] + legit.cumsum(axis=0) - legit / 2
            totals[model_id] += [
                counts.sum(axis=0) for counts in (frauds * legit_below, frauds, legit)
            ]
        for model_id, (concordant_pairs, frauds, legit) in totals.items():
            yield pa.record_batch(
                {
                    MODEL: np.full(len(concordant_pairs), model_id),
                    "lowest_score": np.full(
                        len(concordant_pairs), min_scores[model_id]
                    ),
                    "resample": np.arange(len(concordant_pairs)),
                    "wins": concordant_pairs,
                    "frauds": frauds,
                    "legit": legit,
                }
            )

    def _counts_by_day(self, model_id: int, daily_counts: pa.ListArray) -> np.ndarray:
        """Return fraud and legitimate case counts as two score-by-day matrices."""
        days, frauds, legit = (
            column.to_numpy() for column in daily_counts.flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(len(daily_counts)), daily_counts.value_lengths().to_numpy()
        )
        counts = np.zeros((2, len(daily_counts), len(self.days[model_id])))
        counts[:, row_indices, np.searchsorted(self.days[model_id], days)] = (
            frauds,
            legit,
        )
        return counts


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for model_id in pc.unique(batch[MODEL]):
            scores = batch.filter(pc.equal(batch[MODEL], model_id))
            for start in range(0, len(scores), SCORES_PER_STEP):
                yield model_id.as_py(), scores.slice(start, SCORES_PER_STEP)


def bootstrap_auc(
    cases_df: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 1
) -> DataFrame:
    """Compute each model's exact AUC and 95% percentile interval. Requires a ``day`` column."""
    histogram_df = materialize(
        cases_df.groupBy(MODEL, SCORE, "day").agg(*class_counts())
    )
    model_days_df = histogram_df.select(MODEL, "day").distinct()
    days_by_model = defaultdict(list)
    for model_id, day in sorted(collect_bounded(model_days_df, "days of all models")):
        days_by_model[model_id].append(day)
    partition_stats_df = (
        histogram_df.groupBy(MODEL, SCORE)
        .agg(collect_list(struct("day", "frauds", "legit")).alias("by_day"))
        .orderBy(MODEL, SCORE)
        .mapInArrow(
            DayResampler(dict(days_by_model), num_resamples, seed).summarize_range,
            _RANGE_SCHEMA,
        )
    )
    score_window = Window.partitionBy(MODEL, "resample").orderBy("lowest_score")
    legit_below = F.sum("legit").over(score_window) - col("legit")
    resampled_auc = when(col("resample") > 0, col("auc"))
    intervals_df = (
        partition_stats_df.withColumn("wins", col("wins") + col("frauds") * legit_below)
        .groupBy(MODEL, "resample")
        .agg(try_divide(F.sum("wins"), F.sum("frauds") * F.sum("legit")).alias("auc"))
        .filter(isnotnull("auc"))
        .groupBy(MODEL)
        .agg(
            min_by("auc", "resample").alias("roc_auc"),
            percentile(resampled_auc, 0.025).alias("auc_low"),
            percentile(resampled_auc, 0.975).alias("auc_high"),
        )
    )
    day_counts = [(model_id, len(days)) for model_id, days in days_by_model.items()]
    day_counts_df = create_local_df(
        cases_df.sparkSession, day_counts, f"{MODEL} bigint, days bigint"
    )
    return day_counts_df.join(intervals_df, MODEL)


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each model's ROC AUC by day-level block bootstrap."""
    return bootstrap_auc(read_cases(spark, data_dir, period_no(DAY).alias("day")))
