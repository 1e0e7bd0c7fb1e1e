"""Strict silver layer with one row per transaction, so duplicates cannot fan out scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from riskloom.names import AMOUNT, CAPTURED_AT, DEVICE, ID, LABEL, SPLITS
from riskloom.operators.dedupe import (
    keep_first_per_id,
    get_latest_identity_rows,
    deduplicate_transactions,
)
from riskloom.operators.joins import hot_keys, lookup_join
from riskloom.operators.reshape import union_by_name, union_with_source
from riskloom.parallel import map_concurrently
from riskloom.plans.silver import fill_missing_numeric
from riskloom.sizing import with_join_hint, estimate_join_partitions
from riskloom.sources import files
from riskloom.sources.tables import read_split, store, write_table
from riskloom.sources.workspace import resolve_output_folder

SUMMARY_COLUMNS = (ID, LABEL, AMOUNT, "captures", "id_01", "DeviceType", DEVICE)


def with_latest_capture(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join deduplicated transactions to their latest identity row. Unique keys avoid skew."""
    transactions, keyed_identity = _repartition_by_id(transactions, identity)
    return keep_first_per_id(transactions).join(
        with_join_hint(get_latest_identity_rows(keyed_identity)), ID, "left"
    )


def strict_join(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Join like ``with_latest_capture``, count ``captures`` and zero-fill non-label numerics."""
    transactions, keyed_identity = _repartition_by_id(transactions, identity)
    capture_counts = keyed_identity.groupBy(ID).agg(
        count_distinct(CAPTURED_AT).alias("captures")
    )
    latest_identity = with_join_hint(
        get_latest_identity_rows(keyed_identity).join(
            with_join_hint(capture_counts), ID
        )
    )
    return fill_missing_numeric(
        keep_first_per_id(transactions).join(latest_identity, ID, "left"),
        exclude=[LABEL],
    )


def _repartition_by_id(transactions: DataFrame, identity: DataFrame) -> list[DataFrame]:
    """Drop identity rows with a null id and repartition both tables so tasks can sort in memory.

    Skip repartitioning if either table has a hot key, so duplicates are dropped before the shuffle.
    """
    tables = [transactions, identity.filter(col(ID).isNotNull())]
    num_partitions = estimate_join_partitions(*tables)
    if num_partitions and all(hot_keys(table, [ID]) is None for table in tables):
        return [table.repartition(num_partitions, ID) for table in tables]
    return tables


def find_unmatched_identity(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the distinct identity rows that match no transaction, with a ``reason`` column."""
    null_key_identity = identity.filter(col(ID).isNull())
    keyed_identity = identity.filter(col(ID).isNotNull())
    joined = lookup_join(
        keyed_identity,
        deduplicate_transactions(transactions, lit(True).alias("_known")),
        [ID],
    )
    orphans = joined.filter(col("_known").isNull()).drop("_known")
    return union_with_source(
        "reason", {"null_key": null_key_identity, "unknown_key": orphans}
    ).distinct()


def silver_strict_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write silver tables with one row per transaction and quarantine unmatched identity rows."""
    folder = resolve_output_folder(spark, output_dir, "strict-silver")

    def build_split(split: str) -> DataFrame:
        tables = read_split(spark, data_dir, split)
        write_table(
            find_unmatched_identity(*tables), files.join(folder, f"{split}_quarantine")
        )
        stored = store(strict_join(*tables), files.join(folder, f"{split}_joined"))
        summary_columns = [name for name in SUMMARY_COLUMNS if name in stored.columns]
        return stored.select(lit(split).alias("split"), *summary_columns)

    return union_by_name(map_concurrently(spark, build_split, SPLITS))
