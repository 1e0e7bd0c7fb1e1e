"""Deterministic, bounded training samples that are independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from riskloom.llm.documents import sanitized_text
from riskloom.sizing import collect_bounded
from riskloom.sources.tables import create_local_df


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out for evaluation. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int, per_label: bool
) -> DataFrame:
    """Sample at most ``sample_rows`` documents, or about that many for each label if ``per_label``.

    Returns ``doc_id, label, text``. The sample is drawn from ``labels`` (``doc_id, label``), so no
    text is shuffled to draw it. Null ids and labels are ignored. An id appears once for each of its
    labels, with its lexicographically greatest text.
    """
    labels = labels.select("doc_id", "label").dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    if per_label:
        label_counts = labels.groupBy("label").count()
        count_rows = collect_bounded(label_counts, "distinct labels")
        local_counts = create_local_df(
            docs.sparkSession, count_rows, label_counts.schema
        )
        sample_key *= col("count")
        labels = labels.join(broadcast(local_counts), "label").filter(
            sample_key < sample_rows
        )
        sample_rows *= len(count_rows)
    else:
        labels = labels.filter(sample_key * labels.count() < sample_rows)
    sampled_labels = (
        labels.distinct().orderBy(sample_key, "doc_id", "label").limit(sample_rows)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id, label`` rows whose label is 0, 1, false or true."""
    label = col("label").try_cast("double")
    return labels.filter(label.isin(0, 1)).select(
        "doc_id", label.cast("int").alias("label")
    )
