"""Unsupervised anomaly detection: score payments by their distance from the training distribution.

The Mahalanobis distance detects both extreme values and unseen combinations of ordinary values. It
also decomposes into per-feature contributions that tell an analyst where to look.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.errors import TrainingError
from riskloom.functions.numeric import (
    columns_to_double_sql,
    get_common_numeric_columns,
    signed_log_sql,
)
from riskloom.names import CARD, ID, LABEL, SECONDS, SPLITS
from riskloom.operators.covariance import compute_moments, compute_scale_factors
from riskloom.operators.matrices import (
    to_zero_filled_matrix,
    pack_numbers,
    invert_symmetric,
)
from riskloom.plans.strict_join import with_latest_capture
from riskloom.sources import files
from riskloom.sources.tables import read_split
from riskloom.sources.workspace import checkpoint, resolve_output_folder

# Added to the diagonal of the correlation matrix, which duplicate or constant features make singular.
RIDGE_PENALTY = 0.05
# Quantile of the training scores used as the alert threshold.
NORMAL_QUANTILE = 0.99
PROFILE_FILE = "normal_profile.json"


@dataclass(frozen=True)
class NormalProfile:
    """Mean, inverse covariance and alert threshold of the log-scaled training payments."""

    features: list[str]
    mean: list[float]
    precision: list[list[float]]
    threshold: float = float("inf")

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        quantile: float = NORMAL_QUANTILE,
    ) -> "NormalProfile":
        packed_df = checkpoint(_pack_log_features(train, features))
        moments = compute_moments(packed_df, len(features))
        if not moments.count:
            raise TrainingError("There is no row to learn normal payments from")
        scale = compute_scale_factors(moments.deviation, of_zero=1)
        inverse = invert_symmetric(
            moments.correlation + RIDGE_PENALTY * np.eye(len(features))
        )
        precision = inverse * np.outer(scale, scale)
        profile = cls(list(features), moments.mean.tolist(), precision.tolist())
        (threshold,) = profile._distances(packed_df).approxQuantile(
            "anomaly_score", [quantile], 1e-4
        )
        return replace(profile, threshold=threshold)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NormalProfile":
        return cls(
            **files.read_json(spark, files.join(folder, PROFILE_FILE), "normal profile")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, files.join(folder, PROFILE_FILE), asdict(self))

    def score(self, df: DataFrame) -> DataFrame:
        """Return each row's ID, distance (``anomaly_score``), ``top_feature`` and ``is_anomaly``."""
        distances = self._distances(_pack_log_features(df, self.features))
        return distances.withColumn("is_anomaly", col("anomaly_score") > self.threshold)

    def _distances(self, packed_df: DataFrame) -> DataFrame:
        schema = f"{ID} bigint, anomaly_score double, top_feature string"
        return packed_df.mapInArrow(self._measure, schema)

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_names = pa.array(self.features)
        precision = np.array(self.precision)
        for batch in batches:
            centred = to_zero_filled_matrix(batch) - self.mean
            contributions = centred * (centred @ precision)
            yield pa.record_batch(
                {
                    ID: batch[ID],
                    "anomaly_score": np.sqrt(contributions.sum(axis=1).clip(min=0)),
                    "top_feature": feature_names.take(contributions.argmax(axis=1)),
                }
            )


def _pack_log_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return pack_numbers(
        df,
        map(signed_log_sql, columns_to_double_sql(df, features)),
        f"BIGINT({ID}) AS {ID}",
    )


def flag_anomalies(train: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Fit a profile on ``train``, save it in ``folder`` and score ``test`` against it.

    Time and card number are excluded because they differ between the splits by design. Columns that
    are missing or change type in ``test`` are also excluded, as every row would look anomalous.
    """
    features = get_common_numeric_columns(
        train, test, exclude=(ID, LABEL, SECONDS, CARD)
    )
    profile = NormalProfile.fit(train, features)
    profile.save(train.sparkSession, folder)
    return profile.score(test)


def anomaly_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag test transactions above the 99th percentile of training scores, without using labels."""
    train, test = (
        with_latest_capture(*read_split(spark, data_dir, split)) for split in SPLITS
    )
    return flag_anomalies(
        train, test, resolve_output_folder(spark, output_dir, "anomalies")
    )
