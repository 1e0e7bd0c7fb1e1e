"""Restartable five-layer pipeline from raw CSV files to published probabilities."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import ConfigurationError, LayerError
from riskloom.names import DATASETS, ID
from riskloom.plans import bronze, final, gold, scoring, silver
from riskloom.sources import files
from riskloom.sources.delivery import export_delivery
from riskloom.sources.tables import StoredTable, read_parquet, read_tables
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "scoring", "final")


@dataclass(frozen=True)
class Folders:
    """Input and output paths of the pipeline layers."""

    raw: str
    bronze: str
    silver: str
    gold: str
    artifacts: str
    final: str
    model: str
    predictions: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> "Folders":
        """Map each field to a subfolder of ``root``, unless ``overrides`` sets its path.

        The model and predictions paths default to the artifacts folder instead.
        """
        overrides = {name: path for name, path in overrides.items() if path}
        paths = {
            field.name: files.join(root, field.name) for field in fields(cls)
        } | overrides
        paths["model"] = scoring.scoring_folder(paths["artifacts"])
        paths["predictions"] = scoring.predictions_path(paths["artifacts"])
        return cls(**paths | overrides)


@dataclass(frozen=True)
class LayerRun:
    """Journal entry for a completed layer."""

    layer: str
    attempt: int
    seconds: float
    tables: list[StoredTable]


@dataclass(frozen=True)
class MedallionPipeline:
    """Runs the layers and records completed ones in a journal in the artifacts folder.

    ``schemas`` and ``multi_line`` are passed to the bronze layer. ``on_feature_table`` is called
    after each gold table is written, and may raise to abort the run.
    """

    spark: SparkSession
    folders: Folders
    schemas: Mapping[str, StructType] | None = None
    multi_line: bool = False
    on_feature_table: Callable[[StoredTable], None] | None = None

    def run(self, first: str = LAYERS[0], last: str = LAYERS[-1]) -> list[LayerRun]:
        """Run the layers from ``first`` to ``last``; raise ``LayerError`` at the first failure.

        Journal entries for ``first`` and all later layers are cleared before their output changes.
        """
        start = LAYERS.index(first)
        end = LAYERS.index(last) + 1
        if start >= end:
            raise ConfigurationError(f"Layer {first} comes after layer {last}")
        attempt, finished = self.journal()
        attempt += 1
        finished = [run for run in finished if run.layer in LAYERS[:start]]
        self._record(attempt, finished)
        for layer in LAYERS[start:end]:
            start_time = time.monotonic()
            try:
                tables = self._run_layer(layer)
            except Exception as error:
                raise LayerError(layer, error) from error
            finished.append(
                LayerRun(
                    layer, attempt, round(time.monotonic() - start_time, 3), tables
                )
            )
            self._record(attempt, finished)
            log.info("Layer %s took %.1f s", layer, finished[-1].seconds)
        return finished

    def resume(self, last: str = LAYERS[-1]) -> list[LayerRun]:
        """Resume from the first layer that did not finish or whose tables are missing."""
        _, finished = self.journal()
        intact_layers = {
            run.layer
            for run in finished
            if all(files.exists(self.spark, table.path) for table in run.tables)
        }
        pending = [
            layer
            for layer in LAYERS[: LAYERS.index(last) + 1]
            if layer not in intact_layers
        ]
        return self.run(pending[0], last) if pending else finished

    def journal(self) -> tuple[int, list[LayerRun]]:
        """Read the attempt count and the completed layers from the journal."""
        if not files.exists(self.spark, self._journal_path):
            return 0, []
        state = files.read_json(self.spark, self._journal_path)
        return state["attempts"], [
            LayerRun(
                **run | {"tables": [StoredTable(**table) for table in run["tables"]]}
            )
            for run in state["finished"]
        ]

    @property
    def _journal_path(self) -> str:
        return files.join(self.folders.artifacts, "run_journal.json")

    def _record(self, attempts: int, finished: list[LayerRun]) -> None:
        journal = {"attempts": attempts, "finished": [asdict(run) for run in finished]}
        files.write_json(self.spark, self._journal_path, journal)

    def _run_layer(self, layer: str) -> list[StoredTable]:
        spark, paths = self.spark, self.folders
        if layer == "bronze":
            return bronze.ingest(
                spark,
                paths.raw,
                paths.bronze,
                schemas=self.schemas,
                multi_line=self.multi_line,
            )
        if layer == "silver":
            return silver.join_and_clean(spark, paths.bronze, paths.silver)
        if layer == "gold":
            callback = self.on_feature_table
            return gold.build_features(
                spark, paths.silver, paths.gold, paths.artifacts, callback
            )
        if layer == "scoring":
            return scoring.fit_and_predict(
                spark, paths.gold, paths.artifacts, paths.model, paths.predictions
            )
        return final.publish_predictions(spark, paths.predictions, paths.final)


def prepare_replay_folders(
    spark: SparkSession, data_dir: str, root: str, **overrides: str | None
) -> Folders:
    """Export the typed tables to CSV as raw input and return the folders under ``root``."""
    tables = dict(zip(DATASETS, read_tables(spark, data_dir, *DATASETS)))
    return Folders.under(root, raw=export_delivery(spark, tables), **overrides)


def end_to_end_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tables to CSV, run all five layers and return the published scores."""
    folders = prepare_replay_folders(
        spark, data_dir, resolve_output_folder(spark, output_dir, "flow")
    )
    MedallionPipeline(spark, folders, multi_line=True).run()
    published = read_parquet(spark, final.published_path(folders.final))
    return published.withColumn(ID, published[ID].cast("bigint"))
