"""Entity resolution for cardholders who share a card number or wallet token.

A holder is identified by card, billing region and account opening day. Payments are first reduced
to distinct match keys of these three attributes, any of which may be null. Each holder matches
exactly four keys, so candidates are counted by aggregation without joining each payment to every
holder of its card.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.clock import DAY, period_no
from riskloom.functions.numeric import nan_to_null
from riskloom.names import CARD, ID, SPLITS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_with_source
from riskloom.parallel import run_concurrently
from riskloom.sources import files
from riskloom.sources.tables import read_tables, store
from riskloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)

MATCH_KEY = "clue"
MATCH_ATTRIBUTES = (CARD, "region", "opening_day")


def resolve_holders(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resolved holders and the payment-to-holder links.

    A link is ``full`` if the payment has all three match attributes. Otherwise it is ``partial``,
    ``ambiguous`` or ``unknown`` when its non-null attributes match one, several or no holders of
    its card, respectively. A holder's ID is the lowest transaction ID among its ``full`` links.
    """
    payments = materialize_if_needed(
        union_with_source(
            "split", dict(zip(SPLITS, map(_extract_match_attributes, (train, test))))
        )
    )
    resolved_keys = materialize(_resolve_match_keys(payments))
    holders = resolved_keys.filter(col("link") == "full")
    links = lookup_join(
        payments.select("split", ID, struct(*MATCH_ATTRIBUTES).alias(MATCH_KEY)),
        resolved_keys,
        [MATCH_KEY],
    )
    return (
        holders.select("holder_id", f"{MATCH_KEY}.*", "holder_transactions"),
        links.select(
            "split", ID, "link", "candidates", "holder_id", "holder_transactions"
        ),
    )


def _extract_match_attributes(transactions: DataFrame) -> DataFrame:
    """Extract card, region and opening day, using ``D1`` (account age in days) only if positive."""
    opening_day = when(nan_to_null("D1") > 0, period_no(DAY) - nan_to_null("D1")).alias(
        "opening_day"
    )
    return deduplicate_transactions(
        transactions, CARD, nan_to_null("addr1").alias("region"), opening_day
    )


def _resolve_match_keys(payments: DataFrame) -> DataFrame:
    match_keys = (
        payments.groupBy(*MATCH_ATTRIBUTES)
        .agg(count("*").alias("payments"), F.min(ID).cast("bigint").alias("first_id"))
        .withColumn(MATCH_KEY, struct(*MATCH_ATTRIBUTES))
    )
    candidates_by_key = (
        match_keys.dropna(subset=list(MATCH_ATTRIBUTES))
        .select(explode(_candidate_match_keys()).alias("fit"), "first_id", MATCH_KEY)
        .groupBy(col("fit").alias(MATCH_KEY))
        .agg(
            count("*").alias("candidates"),
            F.min(struct("first_id", MATCH_KEY)).alias("offer"),
        )
    )
    candidate_count = zeroifnull("candidates")
    holder = when(candidate_count == 1, col("offer"))
    link_type = (
        when(holder[MATCH_KEY] == col(MATCH_KEY), "full")
        .when(candidate_count == 1, "partial")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("unknown")
    )
    # Partitions stay small: at most four keys resolve to a holder, and each unresolved key is alone.
    payment_count = F.sum("payments").over(
        Window.partitionBy(coalesce(holder[MATCH_KEY], MATCH_KEY))
    )
    return match_keys.join(candidates_by_key, MATCH_KEY, "left").select(
        MATCH_KEY,
        link_type.alias("link"),
        candidate_count.alias("candidates"),
        holder["first_id"].alias("holder_id"),
        when(candidate_count == 1, payment_count).alias("holder_transactions"),
    )


def _candidate_match_keys() -> Column:
    """Build a holder's four match keys: its card with each other attribute either set or null."""
    choices = (
        (col(name), lit(None).cast("double").alias(name))
        for name in MATCH_ATTRIBUTES[1:]
    )
    return array(*(struct(CARD, *attributes) for attributes in product(*choices)))


def cardholder_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve shared card numbers into distinct holders and link each transaction to its holder."""
    folder = resolve_output_folder(spark, output_dir, "holders")
    train, test = read_tables(spark, data_dir, "train_transaction", "test_transaction")
    holders, links = resolve_holders(train, test)
    _, stored_links = run_concurrently(
        spark,
        lambda: store(holders, files.join(folder, "holders")),
        lambda: store(links, files.join(folder, "links")),
    )
    return stored_links
