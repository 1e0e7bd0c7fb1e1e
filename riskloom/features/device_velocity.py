"""Device velocity features that detect bursts of cards on one device, which card features miss."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from riskloom.functions.clock import DAY, MICROS_PER_SECOND, ORIGIN_SECONDS
from riskloom.names import CAPTURED_AT, CARD, DEVICE, ID, SECONDS
from riskloom.operators.dedupe import get_latest_identity_rows, deduplicate_transactions
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import (
    as_of,
    apply_with_skew_split,
    with_running_aggregates,
)
from riskloom.sizing import with_join_hint
from riskloom.sources.tables import read_split
from riskloom.sources.workspace import materialize, materialize_if_needed

VELOCITY_COLUMNS = ["recent_payments", "recent_cards"]

# The (transactions, identity) tables of one dataset split.
Split = tuple[DataFrame, DataFrame]


def compute_device_velocity(
    transactions: DataFrame, identity: DataFrame, window: int = DAY
) -> DataFrame:
    """Count the device's payments and distinct cards in the ``window`` seconds before each payment.

    Payments without a device are dropped. The counts are not point-in-time correct: each payment is
    attributed to its latest device, however late that device was captured.
    """
    visits = materialize(_join_payment_devices(transactions, identity))
    sightings = visits.withColumn("known", col(SECONDS))
    return apply_with_skew_split(
        partial(_compute_window_counts, window=window), DEVICE, visits, sightings
    )


def compute_point_in_time_velocity(
    past: Split, current: Split, window: int = DAY, *, unique: bool = False
) -> DataFrame:
    """Compute device velocity for ``current`` payments using only data available at payment time.

    An earlier payment from either split counts only after an identity capture links it to the
    device. ``unique`` indicates that the inputs contain no duplicate transactions.
    """
    sightings = materialize(
        union_by_name([_sightings(*past, unique), _sightings(*current, unique)])
    )
    visits = materialize_if_needed(_join_payment_devices(*current, unique))
    return apply_with_skew_split(
        partial(_compute_window_counts, window=window), DEVICE, visits, sightings
    )


def _join_payment_devices(
    transactions: DataFrame, identity: DataFrame, unique: bool = False
) -> DataFrame:
    devices = (
        get_latest_identity_rows(identity.select(ID, DEVICE, CAPTURED_AT))
        .drop(CAPTURED_AT)
        .dropna()
    )
    return with_join_hint(
        deduplicate_transactions(transactions, CARD, SECONDS, unique=unique)
    ).join(devices, ID)


def _sightings(transactions: DataFrame, identity: DataFrame, unique: bool) -> DataFrame:
    first_capture_time = (
        floor(unix_micros(F.min(CAPTURED_AT)) / MICROS_PER_SECOND) - ORIGIN_SECONDS
    )
    first_captures = (
        identity.groupBy(ID, DEVICE).agg(first_capture_time.alias("known")).dropna()
    )
    return lookup_join(
        materialize_if_needed(first_captures),
        deduplicate_transactions(transactions, CARD, SECONDS, unique=unique),
        [ID],
        "inner",
    )


def _compute_window_counts(
    visits: DataFrame, sightings: DataFrame, window: int, hot: bool
) -> DataFrame:
    """Count the device's active payments and distinct cards as of each row in ``visits``.

    A row in ``sightings`` is active from the later of its payment time and ``known`` until
    ``window`` seconds after the payment. A card is active while any of its rows is, so the sliding
    distinct count is a running sum: +1 when a card's count leaves 0 and -1 when it returns to 0.
    """
    start = greatest(SECONDS, "known")
    end = col(SECONDS) + window
    boundaries = explode(create_map(start, lit(1), end, lit(-1))).alias(SECONDS, "step")
    events = sightings.filter(start < end).select(DEVICE, CARD, boundaries)
    active_delta = expr("int(step_so_far > 0) - int(step_so_far > step)")
    payment_delta = col("step").alias("recent_payments")
    card_delta = when(isnotnull(CARD), active_delta).alias("recent_cards")
    if hot:
        per_card = (
            events.dropna()
            .groupBy(DEVICE, CARD, SECONDS)
            .agg(F.sum("step").alias("step"))
        )
        running_sums = with_running_aggregates(
            per_card, [DEVICE, CARD], [SECONDS], ["step"]
        )
        deltas = union_by_name(
            [
                events.select(DEVICE, SECONDS, payment_delta),
                running_sums.select(DEVICE, SECONDS, card_delta),
            ]
        )
    else:
        # Deltas within the same second sum to the same total regardless of event order.
        running_sums = with_running_aggregates(
            events, [DEVICE, CARD], [SECONDS], ["step"], hot=False
        )
        deltas = running_sums.select(DEVICE, SECONDS, payment_delta, card_delta)
    return as_of(visits, deltas, DEVICE, SECONDS, ID, VELOCITY_COLUMNS, hot=hot).select(
        ID, DEVICE, *VELOCITY_COLUMNS
    )


def device_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device velocity over the 24 hours before each training transaction."""
    return compute_device_velocity(*read_split(spark, data_dir, "train"))
