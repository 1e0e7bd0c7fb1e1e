"""Incremental silver refresh that matches a full rebuild, even with late rows in monthly loads."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    substring_index,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.functions.clock import DAY, WEEK, period_no, utc_month
from riskloom.names import AMOUNT, CAPTURED_AT, ID, LABEL, POSTED_AT, SECONDS
from riskloom.operators.fingerprints import content_hash
from riskloom.operators.joins import left_join
from riskloom.operators.reshape import union_by_name, union_with_source
from riskloom.parallel import map_concurrently
from riskloom.plans.silver import fill_missing_numeric
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.snapshots import PARTITION_COL, SnapshotTable
from riskloom.sources.tables import read_split
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# LOAD holds the arrival month; VERSION holds that month plus a fingerprint of its content.
LOAD, VERSION = "load", "version"
TRANSACTIONS = "transactions"
IDENTITY = "identity"


def load_month(arrived_at: Column | str) -> Column:
    return utc_month(unix_seconds(arrived_at))


class IncrementalSilver:
    """Landing tables partitioned by arrival month, and their join partitioned by payment time.

    Identity rows stay in the landing area, matched or not, so late transactions can still join them.
    A load reads full rows only for the partitions it rewrites, and just the ids for the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transaction_schema: StructType,
        identity_schema: StructType,
        partition_seconds: int = WEEK,
    ):
        self._spark, self._folder = spark, folder
        landed_transaction_schema, landed_identity_schema = (
            StructType([*schema]).add(VERSION, "string")
            for schema in (transaction_schema, identity_schema)
        )
        self._schemas = {
            TRANSACTIONS: landed_transaction_schema.add(PARTITION_COL, "long"),
            IDENTITY: landed_identity_schema,
        }
        self._register = self._landing("versions.json")
        joined_schema = StructType(
            [*transaction_schema, *(f for f in identity_schema if f.name != ID)]
        )
        path = files.join(folder, "joined")
        self.table = SnapshotTable(
            spark, path, joined_schema, SECONDS, partition_seconds, regroup=False
        )

    def land(self, transactions: DataFrame, identity: DataFrame) -> None:
        """Write complete months of both tables to the landing area, superseding earlier versions.

        Months are versioned by content hash, so a replay writes nothing. A changed month is written
        alongside its earlier versions and then registered, so a crash leaves the old one active.
        """
        incoming = {
            TRANSACTIONS: transactions.withColumns(
                {LOAD: load_month(POSTED_AT), PARTITION_COL: self.table.part}
            ),
            IDENTITY: identity.withColumn(LOAD, load_month(CAPTURED_AT)),
        }
        registered = self._versions()
        changed = dict(_get_month_versions(incoming).items() - registered.items())
        if not changed:
            return
        version = map_from_arrays(lit([*changed]), lit([*changed.values()]))[col(LOAD)]

        def write_table(name: str) -> None:
            partition_columns = (
                [VERSION, PARTITION_COL] if name == TRANSACTIONS else [VERSION]
            )
            (
                incoming[name]
                .filter(col(LOAD).isin(*changed))
                .withColumn(VERSION, version)
                .drop(LOAD)
                .hint("rebalance", *partition_columns)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_columns)
                .parquet(self._landing(name))
            )

        map_concurrently(self._spark, write_table, incoming)
        files.write_json(self._spark, self._register, registered | changed)

    def refresh(self) -> None:
        """Apply all new or changed landed months, oldest first.

        Partitions affected only by a month's earlier versions are also rewritten to drop stale rows.
        """
        versions = self._versions()
        committed_loads = self.table.loads()
        applied_months = {
            month for month, version in versions.items() if version in committed_loads
        }
        if applied_months == versions.keys():
            return
        transactions, identity = map_concurrently(
            self._spark, self._landed, [TRANSACTIONS, IDENTITY]
        )
        affected = _find_affected_partitions(transactions, identity)
        for load in sorted(versions.keys() - applied_months):
            applied_months.add(load)
            partitions = sorted({part for month, part in affected if month == load})
            source_months = sorted(
                applied_months
                & {month for month, part in affected if part in partitions}
            )
            log.info(
                "Load %s revises ranges %s from the rows of %s",
                load,
                partitions,
                source_months,
            )
            is_source = col(VERSION).isin([versions[month] for month in source_months])
            joined = left_join(
                transactions.filter(
                    is_source & col(PARTITION_COL).isin(partitions)
                ).drop(LOAD, VERSION, PARTITION_COL),
                identity.filter(is_source).drop(LOAD, VERSION),
            )
            self.table.replace(versions[load], fill_missing_numeric(joined), partitions)

    def _landing(self, name: str) -> str:
        return files.join(self._folder, "landing", name)

    def _landed(self, name: str) -> DataFrame:
        df = self._spark.read.schema(self._schemas[name]).parquet(self._landing(name))
        return df.withColumn(LOAD, substring_index(VERSION, "#", 1))

    def _versions(self) -> dict[str, str]:
        """Return the active version of each landed month."""
        manifest_exists = files.exists(self._spark, self._register)
        return files.read_json(self._spark, self._register) if manifest_exists else {}


def _get_month_versions(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    table_hashes = {
        name: df.groupBy(LOAD).agg(content_hash(df).alias("content"))
        for name, df in tables.items()
    }
    digest = F.hex(bit_xor(xxhash64("table", "content")))
    versions = (
        union_with_source("table", table_hashes)
        .groupBy(LOAD)
        .agg(concat_ws("#", LOAD, digest))
    )
    return dict(collect_bounded(versions, "months"))


def _find_affected_partitions(
    transactions: DataFrame, identity: DataFrame
) -> list[Row]:
    """Return the (load, partition) pairs affected by each load's transaction or identity rows."""
    matched_identity = (
        identity.select(ID, LOAD)
        .distinct()
        .join(transactions.select(ID, PARTITION_COL).distinct(), ID)
    )
    affected = union_by_name(
        [
            transactions.select(LOAD, PARTITION_COL),
            matched_identity.select(LOAD, PARTITION_COL),
        ]
    )
    return collect_bounded(affected.distinct(), "ranges of all loads")


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Compute control totals and the latest contributing load for each payment day."""
    return silver.groupBy(period_no(DAY).alias("day_no")).agg(
        count("*").alias("row_count"),
        count(CAPTURED_AT).alias("rows_with_identity"),
        count_if(col(LABEL) == 1).alias("frauds"),
        F.sum(AMOUNT).alias("amount_sum"),
        load_month(F.max(greatest(POSTED_AT, CAPTURED_AT))).alias("last_load"),
    )


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver table from monthly loads with late rows, and return its daily totals."""
    transactions, identity = read_split(spark, data_dir, "train")
    folder = resolve_output_folder(spark, output_dir, "incremental-silver")
    silver = IncrementalSilver(spark, folder, transactions.schema, identity.schema)
    silver.land(transactions, identity)
    silver.refresh()
    return compute_daily_totals(silver.table.read())
