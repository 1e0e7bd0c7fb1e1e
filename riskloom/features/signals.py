"""Principal component analysis (PCA) of the processor's opaque, highly correlated signals."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import columns_to_double_sql
from riskloom.names import ID
from riskloom.operators.covariance import compute_moments, compute_scale_factors
from riskloom.operators.dedupe import keep_first_per_id
from riskloom.operators.matrices import to_zero_filled_matrix, pack_numbers
from riskloom.sources import files
from riskloom.sources.tables import create_local_df, read_table, write_table
from riskloom.sources.workspace import checkpoint, resolve_output_folder

SIGNAL_COLUMNS = tuple(f"V{number}" for number in range(1, 49))
NUM_COMPONENTS = 10
PROJECTION_FILE = "projection.json"


@dataclass(frozen=True)
class Projection:
    """Standardization parameters and PCA loadings, fitted once and reusable on new data."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    variances: list[float]
    loadings: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_components: int = NUM_COMPONENTS
    ) -> "Projection":
        """Fit PCA using the leading eigenvectors of the correlation matrix.

        Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
        """
        moments = compute_moments(
            pack_numbers(df, columns_to_double_sql(df, columns)), len(columns)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        principal_axes = eigenvectors.T[::-1][:num_components]
        return cls(
            columns=list(columns),
            means=moments.mean.tolist(),
            deviations=moments.deviation.tolist(),
            variances=eigenvalues[::-1][:num_components].clip(min=0).tolist(),
            loadings=[
                (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
                for axis in principal_axes
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Projection":
        return cls(
            **files.read_json(spark, files.join(folder, PROJECTION_FILE), "projection")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, files.join(folder, PROJECTION_FILE), asdict(self))

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each row's ID and ``component_<n>`` scores.

        Missing values and missing columns are treated as 0.
        """
        packed = pack_numbers(
            df, columns_to_double_sql(df, self.columns), f"BIGINT({ID}) AS {ID}"
        )
        schema = ", ".join(
            [f"{ID} bigint", *(f"{name} double" for name in self._outputs)]
        )
        return packed.mapInArrow(self._project, schema)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the variance, explained variance ratio and loadings of each component."""
        num_nonconstant = np.count_nonzero(self.deviations)
        return create_local_df(
            spark,
            (
                (
                    number,
                    variance,
                    variance / num_nonconstant if num_nonconstant else None,
                    axis,
                )
                for number, (variance, axis) in enumerate(
                    zip(self.variances, self.loadings), 1
                )
            ),
            "component int, variance double, explained_share double, loadings array<double>",
        )

    @property
    def _outputs(self) -> list[str]:
        return [f"component_{number}" for number in range(1, len(self.loadings) + 1)]

    def _project(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(self.loadings) * compute_scale_factors(
            np.array(self.deviations)
        )
        for batch in batches:
            centred = to_zero_filled_matrix(batch.drop_columns(ID)) - self.means
            yield pa.record_batch(
                [batch[ID], *(weights @ centred.T)], names=[ID, *self._outputs]
            )


def signal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce each training transaction's signals to ten principal components and write them."""
    folder = resolve_output_folder(spark, output_dir, "signal-components")
    signals = read_table(spark, data_dir, "train_transaction").select(
        ID, *SIGNAL_COLUMNS
    )
    transactions = checkpoint(keep_first_per_id(signals))
    projection = Projection.fit(transactions, SIGNAL_COLUMNS)
    projection.save(spark, folder)
    write_table(projection.transform(transactions), files.join(folder, "components"))
    return projection.describe(spark)
