"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\n\n\n",
    "\x00 é 語 😀",
    "a b c",
    "?! 42",
]
EDGE_CASE_TEXTS += ["q" * 300_000]
# Column names that the operators use internally, plus two that need escaping.
CONFLICTING_COLUMNS = (
    "row result text_hash id_hash node count hash offset seed length a.b `c`".split()
)


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Return the text with the words at the given positions replaced by new ones."""
    words = text.split(" ")
    return " ".join(
        f"new{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with ids from 0, adding each of ``CONFLICTING_COLUMNS`` set to its name."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return make_text_df(spark, enumerate(texts)).select("*", *extra_columns)


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_local_df(spark, enumerate(labels), "doc_id bigint, label int")


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows sorted by ``doc_id``, nulls first, asserting any extra columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row.get(name, name) == name for row in rows for name in CONFLICTING_COLUMNS
    )
    return sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"]))
