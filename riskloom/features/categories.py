"""Ordinal and frequency encoding of categorical columns, fitted on the training split only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    pmod,
)

from riskloom.functions.numeric import array_sql, quoted
from riskloom.functions.text import normalize_category, get_string_columns
from riskloom.names import ID
from riskloom.operators.dedupe import keep_first_per_id
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import POSITION, VALUE, unpivot_expressions
from riskloom.operators.running import with_running_aggregates
from riskloom.sources import files
from riskloom.sources.tables import read_tables, store
from riskloom.sources.workspace import resolve_output_folder

COLUMN = "column"
# Columns up to this cardinality use an array lookup (most frequent first) instead of a join.
LISTED_VALUES = 256


def fit_vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column, value, code, frequency)`` rows, coded from 0 by descending frequency."""
    counts = (
        _unpivot_categories(train, columns)
        .groupBy(COLUMN, VALUE)
        .agg(count("*").alias("rows"), lit(1).alias("values"))
    )
    return with_running_aggregates(
        counts, [COLUMN], [desc("rows"), VALUE], sums=["rows", "values"]
    ).select(
        COLUMN,
        VALUE,
        (col("values_so_far") - 1).cast("int").alias("code"),
        (col("rows") / col("rows_total")).alias("frequency"),
    )


def encode(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], key: str = ID
) -> DataFrame:
    """Return ``codes`` and ``frequencies`` arrays per ``key``, in the order of ``columns``.

    An unseen value gets its column's next unused code and frequency 0. The vocabulary is joined
    rather than collected, since free text can make it as large as the data.
    """
    cardinalities = _sizes(vocabulary, columns)

    def pivot_to_array(measure: str, defaults: Sequence[int]) -> Column:
        expressions = (
            f"coalesce(max({measure}) FILTER (WHERE {POSITION} = {position}), {default})"
            for position, default in enumerate(defaults)
        )
        return expr(array_sql(expressions))

    return (
        lookup_join(_unpivot_categories(df, columns, key), vocabulary, [COLUMN, VALUE])
        .groupBy(key)
        .agg(
            pivot_to_array(
                "code", [cardinalities.get(name, 0) for name in columns]
            ).alias("codes"),
            pivot_to_array("frequency", [0] * len(columns)).alias("frequencies"),
        )
    )


def with_codes(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the ``encode`` codes as ``<column>_code``. Only high-cardinality columns need a join."""
    cardinalities = _sizes(vocabulary, columns)
    inline_values = {
        name: [] for name in columns if cardinalities.get(name, 0) <= LISTED_VALUES
    }
    for row in (
        vocabulary.filter(col(COLUMN).isin(*inline_values)).orderBy("code").collect()
    ):
        inline_values[row[COLUMN]].append(row[VALUE])
    for name in columns:
        code_column = f"{name}_code"
        unseen_code = lit(cardinalities.get(name, 0))
        if name in inline_values:
            position = array_position(
                lit(inline_values[name]).cast("array<string>"), normalize_category(name)
            )
            # An unseen value has position 0, which pmod wraps around to the next unused code.
            df = df.withColumn(
                code_column, pmod(position - 1, unseen_code + 1).cast("int")
            )
        else:
            lookup = (
                vocabulary.filter(col(COLUMN) == name)
                .select(VALUE, "code")
                .toDF("_value", code_column)
            )
            df = lookup_join(
                df.withColumn("_value", normalize_category(name)), lookup, ["_value"]
            )
            df = df.withColumn(code_column, coalesce(code_column, unseen_code)).drop(
                "_value"
            )
    return df


def _sizes(vocabulary: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    return dict(
        vocabulary.filter(col(COLUMN).isin(*columns)).groupBy(COLUMN).count().collect()
    )


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    return unpivot_expressions(df, map(quoted, columns), *id_columns).withColumns(
        {COLUMN: get(lit(list(columns)), POSITION), VALUE: normalize_category(VALUE)}
    )


def category_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a training vocabulary, then use it to encode the test split's string columns."""
    train, test = read_tables(spark, data_dir, "train_transaction", "test_transaction")
    columns = get_string_columns(train)
    path = files.join(
        resolve_output_folder(spark, output_dir, "category-encoding"), "vocabulary"
    )
    return encode(
        test, store(fit_vocabulary(keep_first_per_id(train), columns), path), columns
    )
