"""Backfill a streaming job's tables by replaying historical data through it.

The feed is stored next to the job's checkpoint, so an interrupted replay resumes where it stopped
and rerunning a completed replay adds no rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources import files

WAVE = "wave"
WAVES = 3


class FileFeed:
    """Stage files and move them in waves to ``inbox``, the input directory of a stream.

    ``stage_files`` writes them under ``wave=<n>`` in the directory it is given. It is skipped if
    staging has already completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        name: str,
        stage_files: Callable[[str], None],
    ):
        self._spark = spark
        self._staged = files.join(job_dir, "feeds", name, "staged")
        self.inbox = files.join(job_dir, "feeds", name, "inbox")
        if not files.exists(spark, self.inbox):
            stage_files(self._staged)
            files.make_folder(spark, self.inbox)

    def release(self, wave: int) -> None:
        name = f"{WAVE}={wave}"
        if files.exists(self._spark, files.join(self._staged, name)):
            files.move(
                self._spark,
                files.join(self._staged, name),
                files.join(self.inbox, name),
            )


class TableFeed(FileFeed):
    """Split a DataFrame into equal arrival-time intervals and expose them through ``stream``."""

    def __init__(self, df: DataFrame, arrival_col: str, job_dir: str, name: str):
        def stage_files(staging_dir: str) -> None:
            arrival_ts = unix_seconds(arrival_col)
            min_ts, max_ts = (
                ts or 0 for ts in df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
            )
            wave = zeroifnull(
                floor((arrival_ts - min_ts) * WAVES / (max_ts - min_ts + 1))
            )
            df.withColumn(WAVE, wave).write.mode("overwrite").partitionBy(WAVE).parquet(
                staging_dir
            )

        super().__init__(df.sparkSession, job_dir, name, stage_files)
        reader = df.sparkSession.readStream.schema(df.schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(self.inbox)


def process_available_data(*writers: DataStreamWriter) -> None:
    """Start the queries from their checkpoints, process all available data, then stop them."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(feeds: Sequence[FileFeed], *writers: DataStreamWriter) -> None:
    """Process the feeds one wave at a time, releasing each wave while the queries are stopped."""
    for wave in range(WAVES):
        for feed in feeds:
            feed.release(wave)
        process_available_data(*writers)
