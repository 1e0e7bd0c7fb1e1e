"""Unpivot wide tables to long format, so one aggregate can cover any number of columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode_outer

from riskloom.functions.numeric import array_sql, columns_to_double_sql, without_codegen
from riskloom.sources.tables import create_local_df

POSITION, VALUE = "position", "value"


def unpivot_expressions(
    df: DataFrame, values_sql: Iterable[str], *keep_cols: str
) -> DataFrame:
    """Unpivot SQL expressions into rows of ``keep_cols``, a 0-based ``position`` and ``value``.

    The array is built in a separate projection so the explode uses codegen regardless of input
    width. The outer explode stops Spark from building the array a second time to check its size.
    """
    packed = df.selectExpr(
        *keep_cols, f"{without_codegen(array_sql(values_sql))} AS _values"
    )
    return packed.select("*", posexplode_outer("_values").alias(POSITION, VALUE)).drop(
        "_values"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot ``columns`` as doubles. NaN is preserved, and missing columns become null."""
    return unpivot_expressions(df, columns_to_double_sql(df, columns), *keep_cols)


def map_positions_to_names(
    stats: DataFrame, names: Sequence[str], alias: str
) -> DataFrame:
    """Replace ``position`` with the column name. Columns without stats get a row of nulls."""
    columns = create_local_df(
        stats.sparkSession, enumerate(names), f"{POSITION} int, {alias} string"
    )
    return columns.join(stats, POSITION, "left").drop(POSITION)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding a leading column with each row's source table."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
