"""Missing-value profiling: the impact of zero imputation and columns with shared null patterns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_and,
    bit_get,
    col,
    count,
    count_if,
    explode,
    get,
    isnan,
    isnull,
    lit,
    min_by,
    sequence,
    stddev_samp,
    zeroifnull,
)

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import fill_zero, nan_to_null, quoted
from riskloom.names import DATASETS
from riskloom.operators.joins import left_join
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_numeric,
    map_positions_to_names,
    union_with_source,
)
from riskloom.sizing import spread
from riskloom.sources.tables import create_local_df, read_split, read_tables

WORD_BITS = 63


def profile_missing_values(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Profile each joined feature: missing counts by cause and stats before and after zero fill."""
    joined = left_join(transactions, identity.withColumn("_identified", lit(True)))
    features = FeatureSpec.of(joined).features
    identity_offset = len(set(features) & set(transactions.columns))
    unmatched = isnull("_identified") & (col(POSITION) >= identity_offset)
    value = nan_to_null(VALUE)
    conditions = {
        "unmatched": unmatched,
        "nulls": isnull(VALUE) & ~unmatched,
        "nans": isnan(VALUE),
        "zeros": value == 0,
        "nonzeros": value != 0,
    }
    stats = (
        unpivot_numeric(joined, features, "_identified")
        .groupBy(POSITION)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_present"),
            avg(fill_zero(VALUE)).alias("mean_filled"),
            stddev_samp(fill_zero(VALUE)).alias("stddev_filled"),
        )
    )
    return map_positions_to_names(stats, features, "feature").fillna(
        0, list(conditions)
    )


def group_columns_by_null_pattern(tables: dict[str, DataFrame]) -> DataFrame:
    """Group the columns of each table that are null in exactly the same rows.

    A column's signature is the set of columns that are null whenever it is: the bitwise AND of the
    null masks of those rows. Two signatures are equal if and only if the columns are null in the
    same rows, so one mergeable aggregate is enough, with no hashing or pairwise comparison.
    """
    max_columns = max(len(df.columns) for df in tables.values())
    word_columns = [f"word_{i}" for i in range(max_columns // WORD_BITS + 1)]
    masks = union_with_source(
        "table_name",
        {name: _build_null_masks(df, word_columns) for name, df in tables.items()},
    )
    positions = explode(sequence(lit(0), lit(len(word_columns) * WORD_BITS - 1)))
    signatures = (
        masks.groupBy("table_name", *word_columns)
        .count()
        .withColumn(POSITION, positions)
        .filter(_get_bit(word_columns, col(POSITION)) == 1)
        .groupBy("table_name", POSITION)
        .agg(
            F.sum("count").alias("null_count"),
            *(bit_and(word).alias(word) for word in word_columns),
        )
    )
    columns_df = create_local_df(
        masks.sparkSession,
        (
            (name, *column)
            for name, df in tables.items()
            for column in enumerate(df.columns)
        ),
        f"table_name string, {POSITION} int, column_name string",
    )
    signature_window = Window.partitionBy("table_name", *word_columns)
    return columns_df.join(signatures, ["table_name", POSITION], "left").select(
        "table_name",
        "column_name",
        zeroifnull("null_count").alias("null_count"),
        min_by("column_name", POSITION).over(signature_window).alias("group_leader"),
        count("*").over(signature_window).cast("int").alias("group_size"),
    )


def _build_null_masks(df: DataFrame, word_columns: list[str]) -> DataFrame:
    bit_exprs = {word: ["0L"] for word in word_columns}
    for position, name in enumerate(df.columns):
        word, bit = divmod(position, WORD_BITS)
        bit_exprs[word_columns[word]].append(
            f"IF({quoted(name)} IS NULL, {1 << bit}L, 0L)"
        )
    return df.selectExpr(
        *(f"{' | '.join(parts)} AS {word}" for word, parts in bit_exprs.items())
    )


def _get_bit(word_columns: list[str], position: Column) -> Column:
    word = get(array(*word_columns), (position / WORD_BITS).cast("int"))
    return bit_get(word, position % WORD_BITS)


def zero_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of observed and imputed zeros for each training feature."""
    transactions, identity = read_split(spark, data_dir, "train")
    return profile_missing_values(spread(transactions), identity)


def missing_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group input columns by null pattern; a shared pattern suggests a common upstream source."""
    return group_columns_by_null_pattern(
        dict(zip(DATASETS, read_tables(spark, data_dir, *DATASETS)))
    )
