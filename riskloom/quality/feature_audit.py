"""Detect features that are missing, misspelled or differently typed in the scoring data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import NumericType, StructField

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import to_double_sql, quoted
from riskloom.functions.text import find_similar_column
from riskloom.names import DATASETS
from riskloom.operators.reshape import union_by_name
from riskloom.sources.tables import create_local_df, read_tables
from riskloom.sources.workspace import resolve_output_folder

FINDING_SCHEMA = (
    "ordinal int, feature string, train_type string, test_type string, status string, "
    "lookalike string, lost_values bigint"
)


def audit_features(
    spec: FeatureSpec, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compare the feature columns of ``train_df`` with the schema of the corresponding ``test_df``.

    ``lost_values`` counts test values that never reach the model. Only mismatched columns are read.
    """
    train_fields, test_fields = (
        {field.name: field for field in df.schema} for df in (train_df, test_df)
    )
    findings, loss_predicates = [], {}
    for ordinal, name in enumerate(spec.features, start=1):
        if name not in train_fields:
            continue
        train_type = train_fields[name].dataType.simpleString()
        test_type = (
            test_fields[name].dataType.simpleString() if name in test_fields else None
        )
        status = {None: "absent", train_type: "same"}.get(test_type, "retyped")
        similar_name = (
            find_similar_column(name, test_fields) if status == "absent" else None
        )
        if similar_name:
            loss_predicates[ordinal] = _has_value_sql(test_fields[similar_name])
        elif status == "retyped":
            loss_predicates[ordinal] = (
                f"{quoted(name)} IS NOT NULL AND {to_double_sql(test_fields[name])} IS NULL"
            )
        findings.append((ordinal, name, train_type, test_type, status, similar_name))
    count_exprs = [count_if(expr(sql)) for sql in loss_predicates.values()]
    lost_counts = (
        dict(zip(loss_predicates, test_df.agg(*count_exprs).first()))
        if count_exprs
        else {}
    )
    rows = ((*finding, lost_counts.get(finding[0], 0)) for finding in findings)
    return create_local_df(train_df.sparkSession, rows, FINDING_SCHEMA)


def _has_value_sql(field: StructField) -> str:
    not_null_sql = f"{quoted(field.name)} IS NOT NULL"
    is_numeric = isinstance(field.dataType, NumericType)
    return (
        f"{not_null_sql} AND NOT isnan({to_double_sql(field)})"
        if is_numeric
        else not_null_sql
    )


def feature_metadata_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the saved features, flagging those that default to 0 or fail to cast in the test data."""
    folder = resolve_output_folder(spark, output_dir, "feature-audit")
    train_payments_df, train_identity_df, test_payments_df, test_identity_df = (
        read_tables(spark, data_dir, *DATASETS)
    )
    FeatureSpec.of(union_by_name([train_payments_df, train_identity_df])).save(
        spark, folder
    )
    spec = FeatureSpec.load(spark, folder)
    train_test_pairs = [
        (train_payments_df, test_payments_df),
        (train_identity_df, test_identity_df),
    ]
    return union_by_name(
        audit_features(spec, train_df, test_df)
        for train_df, test_df in train_test_pairs
    )
