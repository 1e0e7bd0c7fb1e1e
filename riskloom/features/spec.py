"""The ordered feature list, defined at training time and used by all downstream steps."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import SchemaError
from riskloom.functions.numeric import feature_sql, get_numeric_columns, quoted
from riskloom.names import ID, LABEL
from riskloom.sources import files

log = logging.getLogger(__name__)

METADATA_FILE = "feature_metadata.json"


@dataclass(frozen=True)
class FeatureSpec:
    features: tuple[str, ...]
    id_column: str = ID
    label_column: str = LABEL

    @classmethod
    def of(
        cls, train: DataFrame, id_column: str = ID, label_column: str = LABEL
    ) -> "FeatureSpec":
        """Build a spec from all numeric columns except the id and label, in schema order."""
        if label_column not in train.columns:
            raise SchemaError(
                f"The training table lacks its label column {label_column}"
            )
        features = get_numeric_columns(train, exclude=(id_column, label_column))
        return cls(tuple(features), id_column, label_column)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSpec":
        metadata = files.read_json(
            spark, files.join(folder, METADATA_FILE), "feature metadata"
        )
        return cls(
            tuple(metadata["feature_columns"]),
            metadata["id_column"],
            metadata["label_column"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {
            "label_column": self.label_column,
            "id_column": self.id_column,
            "feature_columns": self.features,
            "feature_count": len(self.features),
        }
        files.write_json(spark, files.join(folder, METADATA_FILE), metadata)

    def absent_from(self, df: DataFrame) -> list[str]:
        """Return the features missing from ``df``, matching names case-sensitively."""
        columns = set(df.columns)
        return [name for name in self.features if name not in columns]

    def training_rows(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Like ``scoring_rows``, with the label after the id. Missing labels default to 0."""
        label = feature_sql(df.schema[self.label_column])
        return self._project(
            df,
            f"INT({label}) AS {quoted(self.label_column)}",
            *map(quoted, extra_columns),
        )

    def scoring_rows(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the id, ``extra_columns`` and the features as non-null, non-NaN doubles."""
        return self._project(df, *map(quoted, extra_columns))

    def _project(self, df: DataFrame, *leading_exprs: str) -> DataFrame:
        if missing := self.absent_from(df):
            log.warning(
                "Features without a column default to 0: %s", ", ".join(missing)
            )
        fields = {field.name: field for field in df.schema}
        feature_exprs = (
            f"{feature_sql(fields.get(name))} AS {quoted(name)}"
            for name in self.features
        )
        return df.selectExpr(quoted(self.id_column), *leading_exprs, *feature_exprs)
