"""Single-pass means and covariances for wide tables.

Each task computes a scatter matrix with NumPy, and Spark merges the matrices element-wise. Values
are shifted by a row of the data, so large offsets do not lose precision and a constant column has
a variance of exactly 0. MLlib's covariance of sparse rows guarantees neither.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.operators.matrices import NUMBERS, to_zero_filled_matrix

_CELL_SCHEMA = (
    "i int, j int, n bigint, origin_i double, origin_j double, offset_i double, offset_j double, "
    "scatter double"
)


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centred cross-products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        between_scatter = np.outer(delta, delta) * self.count * weight
        return Moments(
            count,
            self.mean + delta * weight,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """Sample covariance matrix; all zeros for fewer than two rows."""
        return self.scatter / max(self.count - 1, 1)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; entries involving a constant column are 0."""
        scale = compute_scale_factors(self.deviation)
        return np.clip(self.covariance * scale[:, None] * scale, -1, 1)


def compute_scale_factors(stddev: np.ndarray, of_zero: float = 0) -> np.ndarray:
    """Return ``1 / stddev`` for each column, or ``of_zero`` for constant columns."""
    return np.divide(1, stddev, out=np.full_like(stddev, of_zero), where=stddev > 0)


def compute_moments(df: DataFrame, num_columns: int) -> Moments:
    """Compute the moments of ``pack_numbers`` output, treating null and NaN as 0."""
    entries = _merge_partition_moments(
        df.select(NUMBERS).mapInArrow(_compute_partition_moments, _CELL_SCHEMA)
    ).toArrow()
    mean = np.zeros(num_columns)
    scatter = np.zeros((num_columns, num_columns))
    i = entries["i"].to_numpy()
    j = entries["j"].to_numpy()
    mean[i] = entries["mean_i"].to_numpy()
    scatter[i, j] = scatter[j, i] = entries["scatter"].to_numpy()
    count = entries["n"][0].as_py() if entries.num_rows else 0
    return Moments(count, mean, scatter)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's scatter matrix, with means as origin + offset."""
    count, origin, sums, products = 0, None, 0, 0
    for batch in batches:
        values = to_zero_filled_matrix(batch)
        if origin is None:
            origin = values[0].copy()
        values -= origin
        count += len(values)
        sums += values.sum(axis=0)
        products += values.T @ values
    if count:
        offset = sums / count
        scatter = products - np.outer(sums, offset)
        i, j = (index.astype(np.int32) for index in np.triu_indices(len(origin)))
        yield pa.record_batch(
            {
                "i": i,
                "j": j,
                "n": np.full(len(i), count),
                "origin_i": origin[i],
                "origin_j": origin[j],
                "offset_i": offset[i],
                "offset_j": offset[j],
                "scatter": scatter[i, j],
            }
        )


def _merge_partition_moments(partition_moments: DataFrame) -> DataFrame:
    """Sum within- and between-partition scatter, given one row per matrix entry and partition."""
    entry_window = Window.partitionBy("i", "j")
    n = col("n")

    def shifted_mean(axis: str) -> Column:
        origin = col(f"origin_{axis}")
        return origin - F.min(origin).over(entry_window) + col(f"offset_{axis}")

    def centred(mean: str) -> Column:
        return col(mean) - F.sum(n * col(mean)).over(entry_window) / F.sum(n).over(
            entry_window
        )

    return (
        partition_moments.withColumns(
            {"shifted_i": shifted_mean("i"), "shifted_j": shifted_mean("j")}
        )
        .withColumn("between", n * centred("shifted_i") * centred("shifted_j"))
        .groupBy("i", "j")
        .agg(
            F.sum(n).alias("n"),
            (F.min("origin_i") + F.sum(n * col("shifted_i")) / F.sum(n)).alias(
                "mean_i"
            ),
            F.sum(col("scatter") + col("between")).alias("scatter"),
        )
    )
