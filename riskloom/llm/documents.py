"""Helpers for reading documents, running NumPy kernels on them and joining the results back.

A document is a row with an integer ``doc_id`` and a ``text``. All operators share these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Other columns are never read. Operators that return the input rows pass these columns through,
  overwriting only those with the same name as an output column.
- Empty input produces empty output.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.numeric import quoted
from riskloom.llm.ragged import find_run_offsets
from riskloom.operators.joins import hot_keys, salted_join
from riskloom.sizing import MEBIBYTE

# Maps one task's batches to named output columns. It may run setup before the first batch.
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]]

# To bound kernel memory, a batch holds at most this much text plus one document.
BATCH_BYTES = MEBIBYTE

TEXT_KEY = ["text_hash", "text_check"]
ROW_KEY = ["id_hash", "text_hash"]


def doc_id() -> Column:
    return col("doc_id").cast("bigint")


def sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_key() -> dict[str, Column]:
    """Return a 128-bit content hash key, so duplicate texts are processed only once."""
    return dict(zip(TEXT_KEY, (xxhash64("text"), xxhash64(lit(1), "text"))))


def row_key() -> dict[str, Column]:
    """Return a key that identifies a document even if its id is null or shared with another text."""
    return dict(zip(ROW_KEY, (xxhash64(doc_id()), xxhash64("text"))))


def select_keyed_texts(docs: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    return docs.select(*_alias_columns(key), sanitized_text().alias("text"))


def select_keyed_rows(docs: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    """Select the key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_alias_columns(key), struct("*").alias("row"))


def flat_map_batches(
    df: DataFrame, kernel: Kernel, ddl: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``kernel``, which may emit any number of rows. The input ``text`` must be non-null."""
    schema = _ddl_to_arrow_schema(df, ddl)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(_split_batches_by_bytes(batches, batch_bytes)):
            yield _to_batch(columns, schema)

    return df.mapInArrow(run_kernel, ddl)


def annotate(docs: DataFrame, kernel: Kernel, ddl: str, *input_cols: str) -> DataFrame:
    """Add the columns that ``kernel`` computes for each row from ``text`` and ``input_cols``."""
    schema = _ddl_to_arrow_schema(docs, ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def run_kernel(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            _split_batches_by_bytes(
                map(pa.RecordBatch.from_struct_array, struct_arrays), BATCH_BYTES
            )
        ):
            yield _to_batch(columns, schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    result = run_kernel.asNondeterministic()(
        struct(sanitized_text().alias("text"), *input_cols)
    )
    passthrough_cols = [
        quoted(name) for name in _get_passthrough_columns(docs, schema.names)
    ]
    temp_col = f"result_{uuid.uuid4().hex}"
    return docs.select(*passthrough_cols, result.alias(temp_col)).select(
        *passthrough_cols, f"{temp_col}.*"
    )


def hash_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow table that grows with the corpus and is therefore never broadcast.

    A shuffle hash join avoids sorting ``df``, and hot keys are salted to reduce skew.
    """
    return salted_join(
        df, lookup_df.hint("shuffle_hash"), keys, how, hot_keys(df, keys)
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``docs`` to ``annotations``, which must have at most one row per ``key``."""
    output_cols = [name for name in annotations.columns if name not in key]
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in _get_passthrough_columns(docs, output_cols)
    ]
    return hash_join(
        select_keyed_rows(docs, key), annotations, list(key), "left"
    ).select(*passthrough_cols, *output_cols)


def take_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, names: Iterable[str]
) -> dict[str, pa.Array]:
    """Gather the named input columns at ``row_indices`` to include in a kernel's output."""
    return {name: batch[name].take(row_indices) for name in names}


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _get_passthrough_columns(docs: DataFrame, output_cols: list[str]) -> list[str]:
    return [name for name in docs.columns if name.lower() not in output_cols]


def _split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // batch_bytes
        for start, end in pairwise(find_run_offsets(chunk_ids)):
            yield batch.slice(start, end - start)


def _ddl_to_arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(StructType.fromDDL(ddl), prefers_large_types=use_large_types)


def _to_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )
