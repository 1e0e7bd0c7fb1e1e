"""Regex prefilter that lets type inference skip CSV lines already matching the expected types.

Arrow matches a whole line in a single pass, many times faster than parsing it into fields.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    TimestampType,
)

LINE = "line"

# A quoted or unquoted field with no characters that a CSV reader may treat as a line terminator.
_TEXT_PATTERN = r'[^",\x00\r\n\x{FFFF}]*|"(?:[^"\x00\r\n\x{FFFF}]|"")*"'
# Dates that are valid in every year, which excludes February 29.
_DATE_PATTERN = (
    "[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
# Common formats for each type, restricted to values within the type's range.
_FAST_PATH_FIELD_PATTERNS = {
    IntegerType(): "-?[0-9]{1,9}",
    LongType(): "-?[0-9]{1,18}",
    DoubleType(): "-?[0-9]{1,18}(?:[.][0-9]*)?(?:[eE]-?[0-9]{1,2})?|NaN",
    BooleanType(): "true|false|True|False|TRUE|FALSE",
    DateType(): _DATE_PATTERN,
    TimestampType(): f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}Z?)?",
    StringType(): _TEXT_PATTERN,
    NullType(): "",
}


def unusual_lines(
    spark: SparkSession, path: str, types: Sequence[DataType], *, multi_line: bool
) -> DataFrame:
    """Return each non-header ``LINE`` that fails the fast-path pattern for ``types`` (two or more).

    A null marks a line that is not one complete record, such as a short row or part of a multiline
    field. The result is then incomplete, and a CSV parser is needed to find the record boundaries.
    """
    fast_path_pattern = _row_pattern(
        [_FAST_PATH_FIELD_PATTERNS[data_type] for data_type in types]
    )
    record_pattern = _row_pattern([_TEXT_PATTERN] * len(types))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = pa.array([""])
        for batch in filter(len, batches):
            lines, paths = batch.columns
            previous_paths = pa.concat_arrays([last_path.cast(paths.type), paths[:-1]])
            last_path = paths[-1:]
            is_header = pc.and_(
                pc.not_equal(paths, previous_paths), pc.not_equal(paths, "")
            )
            needs_check = pc.or_(
                is_header, pc.invert(pc.match_substring_regex(lines, fast_path_pattern))
            )
            if pc.match_substring_regex(
                lines.filter(needs_check), record_pattern
            ).false_count:
                yield pa.record_batch({LINE: pa.nulls(1, lines.type)})
                return
            yield pa.record_batch(
                {LINE: lines.filter(pc.and_not(needs_check, is_header))}
            )

    text_df = spark.read.text(
        path, lineSep="\n" if multi_line else None, recursiveFileLookup=True
    )
    # Only the first split of a file has a header.
    first_split_path_sql = (
        "IF(_metadata.file_block_start = 0, _metadata.file_path, '') AS file"
    )
    return text_df.selectExpr("value", first_split_path_sql).mapInArrow(
        filter_batches, f"{LINE} string"
    )


def _row_pattern(field_patterns: Sequence[str]) -> str:
    return "^" + ",".join(f"(?:{pattern})?" for pattern in field_patterns) + r"\z"
