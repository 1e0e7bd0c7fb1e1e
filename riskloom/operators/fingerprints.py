"""Content hashes that distinguish a replayed load from one with changed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.numeric import quoted, without_codegen


def content_hash(df: DataFrame) -> Column:
    """Return an aggregate expression that hashes all values, independent of row order."""
    columns = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = [f"isnull({column})" for column in columns]
    row_hash = without_codegen(f"xxhash64({', '.join(columns + null_flags)})")
    return expr(f"concat_ws('_', count(*), sum(CAST({row_hash} AS DECIMAL(28, 0))))")


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a table's ``content_hash`` in one scan, without shuffling its rows."""
    return df.agg(content_hash(df)).first()[0]
