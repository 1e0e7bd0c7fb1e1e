"""Helpers for converting columns to numeric values.

Helpers ending in ``_sql`` return SQL strings. The tables have hundreds of columns, and building one
``selectExpr`` from strings is ten times faster than building the projection from Column objects.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from riskloom.errors import SchemaError

# Optionally signed decimal or exponent notation.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, handling dots, dashes and backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def without_codegen(sql: str) -> str:
    """Exclude an expression over dozens of columns from whole-stage code generation.

    Fused with its scan, it would become one Java method too large to JIT-compile and run four
    times slower. The no-op lambda makes Spark generate short methods instead.
    """
    return f"IF(forall(array(0), _zero -> _zero = 0), {sql}, NULL)"


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def get_common_numeric_columns(
    left: DataFrame, right: DataFrame, exclude: Collection[str] = ()
) -> list[str]:
    """Return the columns that are numeric in both DataFrames, in the order of ``left``."""
    right_columns = set(get_numeric_columns(right))
    return [
        name for name in get_numeric_columns(left, exclude) if name in right_columns
    ]


def to_double_sql(field: StructField | None) -> str:
    """Return SQL that casts the column to double, or null if it is missing or not convertible.

    Booleans become 1 or 0 and timestamps become epoch seconds. Strings must be finite decimal
    numbers, since a plain cast also accepts ``1d``, ``0x1p3`` and ``inf``.
    """
    if field is None or isinstance(field.dataType, (DateType, NullType)):
        return "CAST(NULL AS DOUBLE)"
    column = quoted(field.name)
    if isinstance(field.dataType, (NumericType, BooleanType, TimestampType)):
        return f"CAST({column} AS DOUBLE)"
    if isinstance(field.dataType, StringType):
        cast_expr = f"TRY_CAST({column} AS DOUBLE)"
        is_decimal = rf"{column} RLIKE r'^\s*{DECIMAL_PATTERN}\s*$'"
        return (
            f"IF({is_decimal} AND abs({cast_expr}) < DOUBLE('inf'), {cast_expr}, NULL)"
        )
    raise SchemaError(
        f"Column {field.name} of type {field.dataType.simpleString()} is no number"
    )


def columns_to_double_sql(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Apply ``to_double_sql`` to each column, matching names case-sensitively."""
    fields = {field.name: field for field in df.schema}
    return [to_double_sql(fields.get(name)) for name in columns]


def feature_sql(field: StructField | None) -> str:
    """Return SQL for a model feature: the column as a double, or 0 if null, NaN or missing."""
    return f"nanvl(coalesce({to_double_sql(field)}, 0D), 0D)"


def features_sql(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Apply ``feature_sql`` to each column, matching names case-sensitively."""
    fields = {field.name: field for field in df.schema}
    return [feature_sql(fields.get(name)) for name in columns]


def signed_log_sql(value: str) -> str:
    """Return SQL for a signed log transform, which compresses long-tailed amounts and counters."""
    return f"signum({value}) * log1p(abs({value}))"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def fill_zero(value: Column | str) -> Column:
    return coalesce(nan_to_null(value), lit(0.0))


def to_cents(amount: Column | str) -> Column:
    """Convert to integer cents so that sums are exact in any order. Null and NaN become 0."""
    return F.round(fill_zero(amount) * 100).cast("bigint")
