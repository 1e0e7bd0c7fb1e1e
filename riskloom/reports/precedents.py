"""Find known frauds similar to a payment by nearest-neighbour search on its C and V features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.numeric import features_sql
from riskloom.names import ID, LABEL
from riskloom.operators.covariance import compute_moments, compute_scale_factors
from riskloom.operators.dedupe import keep_first_per_id
from riskloom.operators.matrices import NUMBERS, pack_numbers
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.sources.tables import read_tables

SIMILARITY_COLUMNS = (
    *(f"C{i}" for i in range(1, 15)),
    *(f"V{i}" for i in range(1, 49)),
)
NUM_NEIGHBOURS = 5


def find_similar_frauds(
    train_df: DataFrame,
    test_df: DataFrame,
    columns: Sequence[str] = SIMILARITY_COLUMNS,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return the ``k`` nearest training frauds per test transaction, or all if there are fewer.

    Null and NaN are treated as 0. Columns are standardised over all training transactions; those
    constant in training do not affect the distance. The search is approximate; see ``neighbours``.
    """
    moments = compute_moments(
        keep_first_per_id(pack_numbers(train_df, features_sql(train_df, columns), ID)),
        len(columns),
    )
    means = moments.mean.tolist()
    scales = compute_scale_factors(moments.deviation).tolist()

    def standardise_features(df: DataFrame) -> DataFrame:
        terms = zip(features_sql(df, columns), means, scales)
        scaled_exprs = (
            f"({expr} - ({mean!r}D)) * {scale!r}D" for expr, mean, scale in terms
        )
        return keep_first_per_id(pack_numbers(df, scaled_exprs, ID)).selectExpr(
            f"BIGINT({ID}) AS id", NUMBERS
        )

    frauds_df = train_df.filter(col(LABEL) == 1)
    neighbours_df = nearest_neighbours(
        standardise_features(test_df), standardise_features(frauds_df), k
    )
    return neighbours_df.toDF(ID, "neighbour_rank", "fraud_id", "distance")


def similar_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most similar known frauds for each test transaction."""
    return find_similar_frauds(
        *read_tables(spark, data_dir, "train_transaction", "test_transaction")
    )
