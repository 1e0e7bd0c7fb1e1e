"""SCD Type 2 history of each card's billing region and email domain, with late-arriving data.

A profile holds the last known value of both attributes, and any change starts a new version.
A load cannot affect history before its earliest payment, so it starts from the stored version
in effect at that time, replays the observations from then on, and appends only the differences.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    translate,
    when,
)

from riskloom.functions.clock import WEEK
from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import normalize_text_or_null
from riskloom.incremental.silver_refresh import load_month
from riskloom.names import CARD, ID, POSTED_AT, SECONDS
from riskloom.operators.fingerprints import content_hash
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import apply_with_skew_split, with_running_aggregates
from riskloom.parallel import run_concurrently
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)
from riskloom.streaming.changes import ChangeLog, build_key_filter

ATTRIBUTES = ("region", "mail_domain")
# Arrival month as a yyyyMM integer, e.g. 202403.
MONTH = "month"
OBSERVATIONS_SCHEMA = (
    f"{MONTH} int, {CARD} bigint, {SECONDS} bigint, "
    "region struct<id: bigint, split: int, value: double>, "
    "mail_domain struct<id: bigint, split: int, value: string>"
)
VERSIONS_SCHEMA = (
    f"{CARD} bigint, version_no bigint, region double, mail_domain string, "
    "valid_from bigint, valid_to bigint"
)
PARTITION_SECONDS = 13 * WEEK


def build_observations(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the last non-null value of each attribute per arrival month, card and second.

    Each value carries its payment's id and split, which break ties within the same second.
    """

    def extract_observations(transactions: DataFrame, split: int) -> DataFrame:
        def with_sort_keys(value: Column) -> Column:
            sort_keys = col(ID).alias("id"), lit(split).alias("split")
            return when(value.isNotNull(), struct(*sort_keys, value.alias("value")))

        return transactions.filter(col(CARD).isNotNull()).select(
            translate(load_month(POSTED_AT), "-", "").cast("int").alias(MONTH),
            CARD,
            SECONDS,
            with_sort_keys(nan_to_null("addr1")).alias("region"),
            with_sort_keys(normalize_text_or_null("P_emaildomain")).alias(
                "mail_domain"
            ),
        )

    payments = union_by_name(
        [extract_observations(train, 0), extract_observations(test, 1)]
    )
    return payments.groupBy(MONTH, CARD, SECONDS).agg(
        *(F.max(a).alias(a) for a in ATTRIBUTES)
    )


class CardProfiles:
    """Stores profile versions and the observations needed to recompute them for late rows."""

    def __init__(self, spark: SparkSession, folder: str):
        observations_path, versions_path = (
            files.join(folder, name) for name in ("sightings", "versions")
        )
        self._sightings = SnapshotTable(
            spark, observations_path, OBSERVATIONS_SCHEMA, MONTH, 1
        )
        self._versions = ChangeLog(
            spark, versions_path, VERSIONS_SCHEMA, "valid_from", PARTITION_SECONDS
        )

    def versions(self) -> DataFrame:
        """Return one row per card and version. ``valid_to`` is exclusive, and null if current."""
        return self._versions.read()

    def as_of(self, seconds: int) -> DataFrame:
        """Return the version in effect at ``seconds`` for each card with a payment by then."""
        is_effective = (col("valid_from") <= seconds) & _ends_at_or_after(seconds + 1)
        return self.versions().filter(is_effective)

    def take_in(self, train: DataFrame, test: DataFrame) -> None:
        """Ingest complete arrival months, oldest first, replacing their existing data.

        Months are identified by content hash, so replays are skipped and changed months reloaded.
        """
        incoming = materialize(
            build_observations(train, test).to(self._sightings.schema)
        )
        month_hashes = collect_bounded(
            incoming.groupBy(MONTH).agg(content_hash(incoming)), "months"
        )
        applied_loads = self._sightings.loads()
        for month, month_hash in sorted(month_hashes):
            if (load_id := f"{month}#{month_hash}") not in applied_loads:
                batch = incoming.filter(col(MONTH) == month)
                # Revising is idempotent and safe to retry, so record the load only afterwards.
                self._revise(month, batch)
                self._sightings.replace(load_id, batch, [month])

    def _revise(self, month: int, incoming: DataFrame) -> None:
        affected = incoming.union(self._sightings.read([month]))
        filter_cards, min_seconds = run_concurrently(
            incoming.sparkSession,
            lambda: build_key_filter(affected, CARD),
            lambda: affected.agg(F.min(SECONDS)).first()[0],
        )
        old_versions = materialize_if_needed(
            self._versions.read(
                only=lambda df: filter_cards(df.filter(_ends_at_or_after(min_seconds)))
            )
        )
        other_months = self._sightings.read(set(self._sightings.parts()) - {month})
        recent = other_months.filter(col(SECONDS) >= min_seconds)
        observations = incoming.unionByName(filter_cards(recent))
        base_versions = old_versions.filter(col("valid_from") < min_seconds).drop(
            "valid_to"
        )
        new_versions = apply_with_skew_split(
            _extend_versions,
            CARD,
            base_versions,
            observations,
            sized_by=incoming.unionByName(recent),
        )
        self._versions.revise(
            f"{month}#{files.unique_name('revision')}", old_versions, new_versions
        )


def _ends_at_or_after(seconds: int) -> Column:
    return col("valid_to").isNull() | (col("valid_to") >= seconds)


def _extend_versions(begun: DataFrame, seen: DataFrame, hot: bool) -> DataFrame:
    """Extend the base versions in ``begun`` using the later observations in ``seen``.

    Cards that fit in a single task need only one shuffle for all steps.
    """
    attribute_structs = {
        a: when(isnotnull(a), struct(col(a).alias("value"))) for a in ATTRIBUTES
    }
    combined = union_by_name(
        [
            seen.withColumnRenamed(SECONDS, "valid_from"),
            begun.withColumns(attribute_structs),
        ]
    )
    events = (
        (combined if hot else combined.repartition(CARD))
        .groupBy(CARD, "valid_from", "version_no")
        .agg(*(F.max(name)["value"].alias(name) for name in ATTRIBUTES))
    )
    return _assign_versions(_detect_profile_changes(events, hot), hot)


def _detect_profile_changes(events: DataFrame, hot: bool) -> DataFrame:
    """Return each card's first event and those that change its profile, forward-filling nulls."""
    timestamped = {
        f"last_{a}": when(isnotnull(a), struct("valid_from", a)) for a in ATTRIBUTES
    }
    timeline = with_running_aggregates(
        events.withColumns(timestamped),
        [CARD],
        ["valid_from"],
        maxima=["valid_from", *timestamped],
        include_current=False,
        hot=hot,
    )
    previous = {name: col(f"last_{name}_so_far.{name}") for name in ATTRIBUTES}
    current = {name: coalesce(name, previous[name]) for name in ATTRIBUTES}
    old, new = (
        struct(*(profile[a].alias(a) for a in ATTRIBUTES))
        for profile in (previous, current)
    )
    changes = timeline.filter(isnull("valid_from_so_far") | (old != new))
    return changes.withColumns(current).select(*events.columns)


def _assign_versions(changes: DataFrame, hot: bool) -> DataFrame:
    """Number versions from the stored ``version_no`` or 1, and close each when the next starts."""
    helper_columns = {
        "step": coalesce("version_no", lit(1)),
        "earliness": -col("valid_from"),
    }
    reverse_timeline = with_running_aggregates(
        changes.withColumns(helper_columns),
        [CARD],
        ["earliness"],
        sums=["step"],
        maxima=["earliness"],
        include_current=False,
        hot=hot,
    )
    return reverse_timeline.select(
        CARD,
        (col("step_total") - col("step_so_far")).alias("version_no"),
        *ATTRIBUTES,
        "valid_from",
        (-col("earliness_so_far")).alias("valid_to"),
    )


def card_profile_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history of each card's billing region and email domain from monthly loads."""
    profiles = CardProfiles(
        spark, resolve_output_folder(spark, output_dir, "card-profiles")
    )
    profiles.take_in(
        *read_tables(spark, data_dir, "train_transaction", "test_transaction")
    )
    return profiles.versions()
