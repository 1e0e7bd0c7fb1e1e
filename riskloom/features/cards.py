"""Point-in-time card features, with skew handling so a hot card is never processed by one task.

``unique`` indicates that the inputs are materialized tables without duplicate transactions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from riskloom.functions.clock import DAY, HOUR, WEEK, payment_unix_micros, period_no
from riskloom.functions.numeric import to_cents, nan_to_null
from riskloom.names import AMOUNT, CARD, ID, SECONDS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import lookup_join
from riskloom.operators.outcomes import filter_decisive_reports
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import (
    as_of,
    apply_with_skew_split,
    with_running_aggregates,
)
from riskloom.sizing import with_join_hint
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import materialize_if_needed

REGION = "addr1"
# Output column -> (measure to sum, lookback in seconds).
VELOCITY_WINDOWS = {
    "count_1h": ("payments", HOUR),
    "count_24h": ("payments", DAY),
    "count_7d": ("payments", WEEK),
    "cents_24h": ("cents", DAY),
}


def velocity(
    transactions: DataFrame, *past: DataFrame, unique: bool = False
) -> DataFrame:
    """Compute payment counts and amounts for each transaction's card over ``VELOCITY_WINDOWS``.

    Payments in the ``past`` tables contribute to the windows but produce no output rows.
    """
    tables = (
        _prepare_payments(table, unique, CARD, SECONDS, AMOUNT)
        for table in (transactions, *past)
    )
    return apply_with_skew_split(_compute_velocity_features, CARD, *tables)


def _prepare_payments(
    transactions: DataFrame, unique: bool, *columns: Column | str
) -> DataFrame:
    payments = deduplicate_transactions(transactions, *columns, unique=unique)
    return payments if unique else materialize_if_needed(payments)


def _compute_velocity_features(
    payments: DataFrame, *past: DataFrame, hot: bool
) -> DataFrame:
    """Compute rolling sums, splitting hot cards into time blocks as long as the longest window.

    Each block also includes the per-second aggregates of the previous block. This bounds the size
    of a window partition regardless of the card's transaction volume.
    """
    all_payments = union_by_name([payments.withColumn("_current", lit(True)), *past])
    if hot:
        block_index = period_no(
            max(lookback for _, lookback in VELOCITY_WINDOWS.values())
        )
        per_second = (
            all_payments.filter(isnotnull(CARD))
            .groupBy(CARD, SECONDS)
            .agg(count("*").alias("payments"), F.sum(to_cents(AMOUNT)).alias("cents"))
            .withColumn("block", explode(array(block_index, block_index + 1)))
            .withColumns(_build_window_sums(Window.partitionBy(CARD, "block")))
            .filter(col("block") == block_index)
        )
        features = lookup_join(payments, per_second, [CARD, SECONDS])
    else:
        measures = {"payments": lit(1), "cents": to_cents(AMOUNT)}
        card_measures = {
            name: when(isnotnull(CARD), value) for name, value in measures.items()
        }
        windowed = all_payments.withColumns(card_measures).withColumns(
            _build_window_sums(Window.partitionBy(CARD))
        )
        features = windowed.filter("_current")
    return features.select(
        ID, *(zeroifnull(name).alias(name) for name in VELOCITY_WINDOWS)
    )


def _build_window_sums(window_spec: WindowSpec) -> dict[str, Column]:
    def sum_before(measure: str, offset: int) -> Column:
        """Sum ``measure`` over rows more than ``offset`` seconds before the current row.

        Spark updates an expanding frame incrementally but recomputes a sliding frame for each row.
        """
        frame = window_spec.orderBy(SECONDS).rangeBetween(
            Window.unboundedPreceding, -offset - 1
        )
        return zeroifnull(F.sum(measure).over(frame))

    return {
        name: sum_before(measure, 0) - sum_before(measure, lookback)
        for name, (measure, lookback) in VELOCITY_WINDOWS.items()
    }


def history(past: DataFrame, current: DataFrame, *, unique: bool = False) -> DataFrame:
    """Compare each ``current`` transaction with its card's earlier transactions in both tables."""
    columns = (
        CARD,
        SECONDS,
        nan_to_null(AMOUNT).alias(AMOUNT),
        nan_to_null(REGION).alias(REGION),
    )
    tables = (_prepare_payments(table, unique, *columns) for table in (past, current))
    is_new_region = isnotnull("first_visit") | isnull(CARD)
    return apply_with_skew_split(_with_card_history, CARD, *tables).select(
        ID,
        col("payments").alias("prior_count"),
        (col(SECONDS) - col("last_paid")).alias("seconds_since_last"),
        try_divide("spent", "purchases").alias("prior_mean_amount"),
        col("largest").alias("prior_max_amount"),
        when(isnotnull(REGION), is_new_region).alias("new_region"),
    )


def _with_card_history(past: DataFrame, probes: DataFrame, hot: bool) -> DataFrame:
    """Add aggregates of the card's earlier payments to each row of ``probes``.

    ``first_visit`` flags rows at the card's earliest timestamp in their region.
    """
    positive_amount = when(col(AMOUNT) > 0, col(AMOUNT))
    sums = {
        "payments": lit(1),
        "purchases": positive_amount.isNotNull().cast("int"),
        "spent": positive_amount,
    }
    maxima = {"last_paid": col(SECONDS), "largest": positive_amount}
    if hot:
        payments = (
            union_by_name([past, probes])
            .filter(isnotnull(CARD))
            .withColumns(sums | maxima)
        )
        with_history = as_of(probes, payments, CARD, SECONDS, ID, sums, maxima)
        # Include the first visit's timestamp in the join key to avoid skew on a hot (card, region).
        first_visits = payments.groupBy(CARD, REGION).agg(
            F.min(SECONDS).alias(SECONDS), lit(True).alias("first_visit")
        )
        return lookup_join(with_history, first_visits, [CARD, REGION, SECONDS])

    prior_window = (
        Window.partitionBy(CARD)
        .orderBy(SECONDS)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    card_measures = {
        name: when(isnotnull(CARD), value) for name, value in (sums | maxima).items()
    }
    first_visit_time = F.min(SECONDS).over(Window.partitionBy(CARD, REGION))
    return (
        union_by_name([past, probes.withColumn("_current", lit(True))])
        .withColumns(
            {
                name: zeroifnull(F.sum(card_measures[name]).over(prior_window))
                for name in sums
            }
            | {name: F.max(card_measures[name]).over(prior_window) for name in maxima}
        )
        .withColumn("first_visit", when(col(SECONDS) == first_visit_time, True))
        .filter("_current")
    )


def count_known_outcomes(
    past: DataFrame, current: DataFrame, reports: DataFrame, *, unique: bool = False
) -> DataFrame:
    """Count the card's other payments reported as fraud or cleared as of each current payment."""
    count_columns = ["known_frauds", "known_cleared"]
    probes = _prepare_payments(
        current, unique, CARD, payment_unix_micros().alias("micros")
    )
    # A transaction ID has one card per table, so min and max cover all of its cards.
    distinct_cards = array_distinct(array(F.min(CARD), F.max(CARD)))
    cards_by_id = (
        union_by_name([past.select(ID, CARD), probes])
        .filter(isnotnull(CARD))
        .groupBy(ID)
        .agg(distinct_cards.alias("cards"), F.max("micros").alias("paid"))
    )
    deltas = materialize_if_needed(
        lookup_join(_compute_status_deltas(reports), cards_by_id, [ID], "inner")
    )
    events = deltas.withColumn(CARD, explode("cards"))
    count_as_of = partial(
        as_of, key=CARD, time="micros", probe_id=ID, sums=count_columns
    )
    card_counts = apply_with_skew_split(count_as_of, CARD, probes, events)
    own_counts = (
        deltas.filter(col("micros") < col("paid"))
        .groupBy(ID)
        .agg(*(F.sum(name).alias(f"own_{name}") for name in count_columns))
    )
    other_counts = (
        (col(name) - zeroifnull(f"own_{name}")).alias(name) for name in count_columns
    )
    return card_counts.join(with_join_hint(own_counts), ID, "left").select(
        ID, *other_counts
    )


def _compute_status_deltas(reports: DataFrame) -> DataFrame:
    """Compute each report's delta to the fraud and cleared counts, accounting for reversals."""
    labels = (
        filter_decisive_reports(reports)
        .groupBy(ID, unix_micros("reported_at").alias("micros"))
        .agg(max_by("label", "report_id").alias("label"))
        .withColumn("verdict", struct("micros", "label"))
    )
    with_previous = with_running_aggregates(
        labels, [ID], ["micros"], maxima=["verdict"], include_current=False
    )

    def compute_delta(label: int) -> Column:
        has_label = col("label") == label
        had_label = col("verdict_so_far.label").eqNullSafe(label)
        return has_label.cast("int") - had_label.cast("int")

    return with_previous.select(
        ID,
        "micros",
        compute_delta(1).alias("known_frauds"),
        compute_delta(0).alias("known_cleared"),
    )


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity over the hour, day and week before each training transaction."""
    return velocity(read_table(spark, data_dir, "train_transaction"))


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card recency, prior amount and new-region features for each test transaction."""
    return history(
        *read_tables(spark, data_dir, "train_transaction", "test_transaction")
    )


def card_known_fraud_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card's known fraud as of each test transaction, excluding later reports."""
    table_names = ("train_transaction", "test_transaction", "fraud_reports")
    return count_known_outcomes(*read_tables(spark, data_dir, *table_names))
