"""Normalization of categorical values and column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim
from pyspark.sql.types import StringType

MISSING_CATEGORY = "(none)"


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Normalize the text, returning null if the result is empty."""
    return nullif(normalize_text(text), lit(""))


def normalize_category(text: Column | str) -> Column:
    """Normalize the text, mapping null and empty values to ``MISSING_CATEGORY``."""
    return coalesce(normalize_text_or_null(text), lit(MISSING_CATEGORY))


def find_similar_column(name: str, columns: Iterable[str]) -> str | None:
    """Return the first column that matches ``name``, ignoring case and underscores."""
    target = _normalize_column_name(name)
    return next(
        (column for column in columns if _normalize_column_name(column) == target), None
    )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")
