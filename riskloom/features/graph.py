"""Graph features that link cards through shared devices to detect fraud rings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    zeroifnull,
)

from riskloom.names import CARD, DATASETS, DEVICE, ID, LABEL
from riskloom.operators.components import connected_components
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import hot_keys, lookup_join, salted_join
from riskloom.operators.reshape import union_by_name
from riskloom.parallel import map_concurrently
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize

PROPAGATION_STEPS = 10
# Steps between lineage truncations. These steps share one query plan and its two edge shuffles.
CHECKPOINT_INTERVAL = 3


def build_card_device_edges(splits: Sequence[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return distinct non-null ``(card1, DeviceKey)`` edges from (transactions, identity) pairs."""

    def join_cards_to_devices(
        transactions: DataFrame, identity: DataFrame
    ) -> DataFrame:
        cards = deduplicate_transactions(transactions.filter(isnotnull(CARD)), CARD)
        return lookup_join(identity.select(ID, DEVICE).dropna(), cards, [ID], "inner")

    return (
        union_by_name(join_cards_to_devices(*split) for split in splits)
        .select(CARD, DEVICE)
        .distinct()
    )


def compute_card_fraud_stats(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute ``frauds`` and ``own_rate`` from labelled payments for every card in either table."""
    return (
        union_by_name([deduplicate_transactions(train, CARD, LABEL), test.select(CARD)])
        .filter(isnotnull(CARD))
        .groupBy(CARD)
        .agg(
            count_if(col(LABEL) == 1).alias("frauds"),
            zeroifnull(avg(LABEL)).alias("own_rate"),
        )
    )


def find_card_rings(cards: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each card's ring (connected component over shared devices) and the ring's totals.

    Each device is represented by its minimum card ID, so a high-degree device such as a kiosk adds
    one edge per card rather than one per pair of cards.
    """
    anchors = edges.groupBy(DEVICE).agg(F.min(CARD).alias("anchor"))
    card_edges = lookup_join(edges, anchors, [DEVICE]).withColumnsRenamed(
        {CARD: "a", "anchor": "b"}
    )
    components = connected_components(card_edges).withColumnRenamed("node", CARD)
    device_counts = anchors.groupBy(col("anchor").alias(CARD)).agg(
        count("*").alias("devices")
    )
    members = materialize(
        cards.join(components, CARD, "left")
        .join(device_counts, CARD, "left")
        .withColumn("component", coalesce("component", CARD))
    )
    ring_totals = members.groupBy("component").agg(
        F.min(CARD).alias("ring_id"),
        count("*").alias("ring_cards"),
        zeroifnull(F.sum("devices")).alias("ring_devices"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return lookup_join(
        members.select("component", CARD), ring_totals, ["component"]
    ).drop("component")


def propagate_risk(
    cards: DataFrame, edges: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Propagate fraud rates between cards through shared devices.

    In each step, a device's exposure is the mean risk of its cards, and a card's risk becomes the
    average of its own fraud rate and the mean exposure of its devices.
    """
    edges = materialize(lookup_join(edges, cards.select(CARD, "own_rate"), [CARD]))
    hot_cards = hot_keys(edges, [CARD])
    hot_devices = hot_keys(edges, [DEVICE])
    risk = cards.select(CARD, col("own_rate").alias("risk"))
    for step in range(steps):
        if step and step % CHECKPOINT_INTERVAL == 0:
            risk = materialize(risk)
        exposure = (
            salted_join(edges, risk, [CARD], "inner", hot_cards)
            .groupBy(DEVICE)
            .agg(avg("risk").alias("exposure"))
        )
        risk = (
            salted_join(edges, exposure, [DEVICE], "inner", hot_devices)
            .groupBy(CARD)
            .agg(((F.max("own_rate") + avg("exposure")) / 2).alias("risk"))
        )
    return (
        cards.join(edges.groupBy(CARD).count(), CARD, "left")
        .join(risk, CARD, "left")
        .select(
            CARD,
            zeroifnull("count").alias("devices"),
            "own_rate",
            coalesce("risk", "own_rate").alias("risk"),
        )
    )


def read_graph(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return card fraud stats and card-device edges for both splits, materialized for reuse."""
    train, train_identity, test, test_identity = read_tables(spark, data_dir, *DATASETS)
    edges = build_card_device_edges([(train, train_identity), (test, test_identity)])
    return map_concurrently(
        spark, materialize, [compute_card_fraud_stats(train, test), edges]
    )


def card_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards connected by shared devices into rings and count the known fraud in each."""
    return find_card_rings(*read_graph(spark, data_dir))


def card_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards, including those with no known fraud, by propagating risk over shared devices."""
    return propagate_risk(*read_graph(spark, data_dir))
