"""Convert wide numeric rows to NumPy matrices in tasks, for matrix products Spark SQL lacks.

Each row is packed into one array column, which Arrow converts twice as fast as separate columns.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.numeric import array_sql, without_codegen

NUMBERS = "numbers"


def pack_numbers(
    df: DataFrame, values_sql: Iterable[str], *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols`` and pack the SQL expressions into the array column ``numbers``."""
    array = f"CAST({array_sql(values_sql)} AS ARRAY<DOUBLE>)"
    return df.selectExpr(*keep_cols, f"{without_codegen(array)} AS {NUMBERS}")


def to_zero_filled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Copy a batch of ``pack_numbers`` rows into a new matrix, replacing null and NaN with 0."""
    values = batch[NUMBERS].flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isnan(values), 0, values).reshape(len(batch), -1)


def sum_over_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], num_vectors: int
) -> np.ndarray:
    """Sum ``kernel`` over all batches. It must return ``num_vectors`` vectors of equal length.

    Each task sums its own batches, and Spark adds the partial sums element-wise.
    """
    names = [f"vector_{index}" for index in range(num_vectors)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(kernel, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                [np.arange(total.shape[1]), *total], names=["cell", *names]
            )

    schema = ", ".join(["cell bigint", *(f"{name} double" for name in names)])
    totals = df.mapInArrow(sum_partition, schema).groupBy("cell").sum(*names).toArrow()
    return np.array(
        [column.to_numpy() for column in totals.sort_by("cell").columns[1:]]
    )


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Pseudo-invert by eigendecomposition, as OpenBLAS's LU routines can hang after the JVM fork."""
    return np.linalg.pinv(matrix, hermitian=True)
