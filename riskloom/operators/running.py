"""Cumulative sums and maxima over groups of any size, and exact quantiles derived from them.

A window function processes each group in a single task. To handle skew, rows are range-partitioned
into slices instead; each slice computes its own window, offset by the preceding slices' aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, zeroifnull

from riskloom.operators.joins import hot_keys
from riskloom.operators.reshape import union_by_name
from riskloom.sizing import is_small
from riskloom.sources.workspace import materialize

_SLICE = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def apply_with_skew_split(
    compute: Callable[..., DataFrame],
    key: str,
    *tables: DataFrame,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compute(*tables, hot=...)`` to non-hot and hot keys separately and union the results.

    Only hot keys incur the cost of slicing. The tables are scanned once per branch, and again to
    detect hot keys unless ``sized_by`` is given for that purpose, so prefer materialized inputs.
    """
    sizing_tables = tables if sized_by is None else [sized_by]
    hot_keys_df = hot_keys(
        union_by_name(table.select(key) for table in sizing_tables), [key]
    )
    if hot_keys_df is None:
        return compute(*tables, hot=False)
    lookup_df = hot_keys_df.select(col(key).alias("_hot"))
    is_hot = col(key).eqNullSafe(col("_hot"))
    return union_by_name(
        compute(
            *(table.join(lookup_df, is_hot, join_type) for table in tables), hot=hot
        )
        for join_type, hot in [("left_anti", False), ("left_semi", True)]
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    *,
    include_current: bool = True,
    hot: bool = True,
) -> DataFrame:
    """Add ``<column>_so_far`` for ``sums`` and ``maxima``, and ``<column>_total`` for ``sums``.

    ``keys`` must be non-null, and ``order_by`` should avoid large ties, as tied rows share a slice.
    With no values to aggregate, the running sum is 0 and the maximum is null. Set ``hot=False``
    when every group is known to fit in one task, to avoid a shuffle and materializing the rows.
    """
    frame_end = Window.currentRow if include_current else -1
    if not hot or is_small(df):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window, full_window = window.rowsBetween(
            _START, frame_end
        ), window.rowsBetween(_START, _END)
        return df.withColumns(
            {f"{c}_so_far": zeroifnull(F.sum(c).over(running_window)) for c in sums}
            | {f"{c}_so_far": F.max(c).over(running_window) for c in maxima}
            | {f"{c}_total": F.sum(c).over(full_window) for c in sums}
        )

    # Range boundaries are sampled, so materialize to ensure both reads see the same slices.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    running_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(_START, frame_end)
    )
    sum_exprs = {
        c: zeroifnull(F.sum(c).over(running_window)) + zeroifnull(f"_{c}_before")
        for c in sums
    }
    max_exprs = {
        c: greatest(F.max(c).over(running_window), f"_{c}_before") for c in maxima
    }
    return (
        sliced_df.join(
            _compute_slice_offsets(sliced_df, keys, sums, maxima),
            [*keys, _SLICE],
            "left",
        )
        .withColumns(
            {f"{c}_so_far": expr for c, expr in (sum_exprs | max_exprs).items()}
        )
        .drop(_SLICE, *(f"_{c}_before" for c in [*sums, *maxima]))
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Return one row per group and slice with the preceding slices' aggregates and group totals."""
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    per_slice_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(func(c).alias(c) for c, func in agg_funcs.items())
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = window.rowsBetween(_START, -1)
    full_window = window.rowsBetween(_START, _END)
    return per_slice_df.select(
        *keys,
        _SLICE,
        *(
            func(c).over(preceding_window).alias(f"_{c}_before")
            for c, func in agg_funcs.items()
        ),
        *(F.sum(c).over(full_window).alias(f"{c}_total") for c in sums),
    )


def as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    probe_id: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    *,
    hot: bool = True,
) -> DataFrame:
    """Add to each probe the sums and maxima of strictly earlier events with the same key.

    Probes and events are unioned into one timeline to avoid a range join. Null keys never match.
    """
    events_df = events.filter(col(key).isNotNull()).select(key, time, *sums, *maxima)
    if hot:
        agg_exprs = [
            *(F.sum(c).alias(c) for c in sums),
            *(F.max(c).alias(c) for c in maxima),
        ]
        events_df = events_df.groupBy(key, time).agg(*agg_exprs)
    events_df = events_df.withColumn("_is_event", lit(True))
    timeline_df = union_by_name([probes.withColumn("_is_event", lit(False)), events_df])
    return (
        with_running_aggregates(
            timeline_df, [key], [time, "_is_event", probe_id], sums, maxima, hot=hot
        )
        .filter(~col("_is_event"))
        .select(
            *probes.columns, *(col(f"{c}_so_far").alias(c) for c in [*sums, *maxima])
        )
    )


def quantile_index_range(count_col: str, parts: int) -> tuple[Column, Column]:
    """Return the first and last k for which rank ``ceil(k * total / parts)`` falls in this row.

    ``count_col`` must be one of the ``sums`` passed to ``with_running_aggregates``. If the row
    covers no such rank, the first index is greater than the last.
    """
    first = F.expr(
        f"({count_col}_so_far - {count_col}) * {parts} DIV nullif({count_col}_total, 0) + 1"
    )
    last = F.expr(f"{count_col}_so_far * {parts} DIV nullif({count_col}_total, 0)")
    return first, last


def contains_quantile(count_col: str, k: int, parts: int) -> Column:
    """Flag the single row in each group that covers rank ``ceil(k * total / parts)``."""
    return lit(k).between(*quantile_index_range(count_col, parts))
