"""Partitioned Parquet tables with atomic, idempotent incremental loads.

Overwriting partitions in place loses rows if a job fails mid-commit. Instead, each load writes its
changed partitions to a new folder, then commits a manifest listing the active folders and applied
loads. Readers see the snapshot before or after a load, and replayed loads are skipped.
"""

from collections.abc import Callable, Collection
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from riskloom.functions.numeric import quoted
from riskloom.names import ID
from riskloom.sizing import collect_bounded, is_small
from riskloom.sources import files
from riskloom.sources.tables import create_local_df

PARTITION_COL = "part"
ROWS_PER_PART = 1 << 24
MAX_ID_PARTITIONS = 1000
MAX_FOLDERS_PER_PART = 32
DENSITY_QUANTILES = 16
# Spark splits partitions by compressed size only, which leaves millions of narrow rows in one task.
WRITERS_PER_PARTITION = 16


def estimate_id_range_width(df: DataFrame) -> int:
    """Estimate the ID range width that yields at most ``MAX_ID_PARTITIONS`` well-filled partitions.

    IDs increase over time, so later loads touch few partitions. The width is based on the median
    distance between adjacent quantiles, which is robust to outlier IDs.
    """
    probabilities = [i / DENSITY_QUANTILES for i in range(DENSITY_QUANTILES + 1)]
    quantiles, count = df.agg(
        percentile_approx(ID, probabilities, 1000), F.count(ID)
    ).first()
    spans = [high - low for low, high in pairwise(quantiles or []) if high > low]
    if not spans:
        return ROWS_PER_PART
    rows_per_partition = max(ROWS_PER_PART, count // MAX_ID_PARTITIONS)
    return median_low(spans) * DENSITY_QUANTILES * rows_per_partition // count + 1


class SnapshotTable:
    """A single-writer table partitioned into ranges of ``width`` values of the integer ``column``.

    An existing table keeps the width it was created with. Rows are rebalanced by partition before
    writing to avoid small files. Disable ``regroup`` to skip that shuffle when loads are large and
    touch only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        width: int,
        *,
        regroup: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._regroup = regroup
        self._manifests = files.join(path, "manifests")
        self.width = self._manifest().get("width", width)
        self.part = floor(zeroifnull(column) / float(self.width))

    def loads(self) -> list[str]:
        """Return the IDs of the applied loads, oldest first."""
        return self._manifest()["loads"]

    def parts(self) -> list[int]:
        return sorted(map(int, self._manifest()["parts"]))

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        partition_rows = collect_bounded(
            df.select(self.part).distinct(), f"parts in {self.path}"
        )
        return sorted(part for (part,) in partition_rows)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        folders = self._folders(parts)
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(
        self,
        load_id: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows, compacting partitions with too many folders in the same commit."""
        part_folders = self._manifest()["parts"]
        fragmented = [
            int(part)
            for part in part_folders
            if len(part_folders[part]) >= MAX_FOLDERS_PER_PART
        ]
        if fragmented:
            df = compact(self.read(fragmented).union(df.to(self.schema)))
        self.replace(load_id, df, fragmented)

    def merge(
        self,
        load_id: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing, changes)``."""
        parts = self.parts_of(changes)
        self.replace(load_id, merge_fn(self.read(parts), changes), parts)

    def replace(self, load_id: str, df: DataFrame, parts: Collection[int]) -> None:
        """Atomically clear the given partitions and add ``df``. An already applied load is a no-op.

        For load IDs of the form ``<series>#<number>``, such as streaming micro-batches, the
        manifest retains only the latest ID in each series.
        """
        manifest = self._manifest()
        if load_id in manifest["loads"]:
            return
        part_folders = {
            part: f for part, f in manifest["parts"].items() if int(part) not in parts
        }
        for part, folder in self._write(df).items():
            part_folders.setdefault(part, []).append(folder)
        latest_loads = {
            name.partition("#")[0]: name for name in [*manifest["loads"], load_id]
        }
        new_manifest = {
            "version": manifest["version"] + 1,
            "width": self.width,
            "loads": list(latest_loads.values()),
            "parts": part_folders,
        }
        manifest_path = files.join(
            self._manifests, f"{new_manifest['version']:012}.json"
        )
        files.write_json(self.spark, manifest_path, new_manifest, replace=False)

    def superseded_paths(self) -> list[str]:
        """List stale paths from old or failed loads for a retention job to delete between loads."""

        def list_paths(folder: str) -> list[str]:
            return [
                files.join(folder, name)
                for name in files.list_names(self.spark, folder)
            ]

        data_paths = {
            path
            for load_dir in list_paths(files.join(self.path, "data"))
            for path in list_paths(load_dir)
        }
        return (
            sorted(data_paths.difference(self._folders()))
            + list_paths(self._manifests)[:-1]
        )

    def _folders(self, parts: Collection[int] | None = None) -> list[str]:
        return [
            files.join(self.path, folder)
            for part, folders in self._manifest()["parts"].items()
            if parts is None or int(part) in parts
            for folder in folders
        ]

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = files.join("data", files.unique_name("load"))
        output_path = files.join(self.path, folder)
        partitioned = df.to(self.schema).withColumn(PARTITION_COL, self.part)
        if self._regroup:
            num_writers = 1 if is_small(df) else WRITERS_PER_PARTITION
            salt = pmod(xxhash64(*map(quoted, self.schema.names)), lit(num_writers))
            rebalanced = partitioned.withColumn("_writer", salt).hint(
                "rebalance", PARTITION_COL, "_writer"
            )
            partitioned = rebalanced.drop("_writer")
        partitioned.write.partitionBy(PARTITION_COL).parquet(output_path)
        names = files.list_names(self.spark, output_path)
        return {
            name.removeprefix(f"{PARTITION_COL}="): files.join(folder, name)
            for name in names
        }

    def _manifest(self) -> dict:
        names = files.list_names(self.spark, self._manifests)
        if not names:
            return {"version": 0, "loads": [], "parts": {}}
        return files.read_json(self.spark, files.join(self._manifests, names[-1]))
