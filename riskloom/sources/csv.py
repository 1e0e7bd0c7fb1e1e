"""Read the delivery CSV dialect with an inferred or declared schema."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline, isnotnull, isnull, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.errors import SchemaError
from riskloom.functions.numeric import (
    DECIMAL_PATTERN,
    array_sql,
    quoted,
    without_codegen,
)
from riskloom.operators.reshape import POSITION, VALUE, unpivot_expressions
from riskloom.sizing import is_small
from riskloom.sources import files
from riskloom.sources.screening import LINE, unusual_lines
from riskloom.sources.tables import create_local_df

# Quotes inside a quoted field are escaped by doubling. Timestamps without a time zone are UTC.
DIALECT = {"escape": '"', "timeZone": "UTC"}
FILE_OPTIONS = {**DIALECT, "header": "true", "recursiveFileLookup": "true"}
# Fail if the header differs from the declared schema, as values would load into the wrong columns.
DECLARED_SCHEMA_OPTIONS = {**FILE_OPTIONS, "enforceSchema": "false"}

# Corrupt record column, set by ``parse_fields`` on a wrong field count or a failed conversion.
UNPARSED = "_unparsed"

# One quoted or unquoted field. Possessive matching avoids backtracking on long values.
ANY_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# Required field format for each declared type.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FIELD_PATTERNS = {
    IntegralType: "[+-]?[0-9]+",
    FractionalType: f"{DECIMAL_PATTERN}|NaN",
    BooleanType: "(?i:true|false)",
    DateType: DATE_PATTERN,
    TimestampType: DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Files, such as exported tables, may also use other ISO 8601 timestamp formats.
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + "(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?"
    + _TIMEZONE_PATTERN
    + "?)?)?"
)
# Inference picks the first type compatible with all values in a column, falling back to string.
# Each bitmask marks the compatible types: integers widen to larger numerics, dates to timestamps.
INFERRED_TYPES = {
    IntegerType(): 0b000111,
    LongType(): 0b000110,
    DoubleType(): 0b000100,
    BooleanType(): 0b001000,
    DateType(): 0b110000,
    TimestampType(): 0b100000,
}
# Values matching these patterns are valid for the type without a range check.
_FAST_PATH_PATTERNS = {
    IntegerType(): "-?[0-9]{1,9}+",
    LongType(): "-?[0-9]{1,18}+",
    DoubleType(): "-?[0-9]{1,99}+[.]?[0-9]*+(?:[eE]-?[0-9]{1,2})?+|NaN",
    NullType(): "",
}
# Rows sampled to infer the initial types. The remaining rows are validated against those types.
INFERENCE_SAMPLE_ROWS = 200

RowPrefilter = Callable[[Sequence[DataType]], DataFrame]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header row, or a folder of such files.

    Without ``schema``, types are inferred in an extra pass; with it, invalid fields become null.
    Short rows are padded with nulls and long rows are truncated. ``multi_line`` allows line breaks
    in quoted fields, but prevents a file from being split across tasks.
    """
    files.require_exists(spark, path, "CSV input")
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        raw_df = (
            reader.options(**DECLARED_SCHEMA_OPTIONS)
            .schema(string_schema(schema.names))
            .csv(path)
        )
        return raw_df.selectExpr(*typed_fields_sql(schema))
    reader = reader.options(**FILE_OPTIONS)
    raw_df = reader.csv(path)
    use_prefilter = len(raw_df.columns) > 1 and not is_small(raw_df)
    prefilter = (
        partial(unusual_lines, spark, path, multi_line=multi_line)
        if use_prefilter
        else None
    )
    return reader.schema(infer_schema(raw_df, prefilter)).csv(path)


def infer_schema(text: DataFrame, prefilter: RowPrefilter | None = None) -> StructType:
    """Infer a schema from ``INFERRED_TYPES`` in one full pass. All-null columns become strings.

    Spark's built-in inference reads ``1d`` as a double and ``12:30`` as a time on the current date.
    Rows matching the sampled types cannot widen them, so only mismatches are checked per field.
    A ``prefilter`` such as ``unusual_lines`` finds these in the raw lines without parsing the rest.
    """
    if not text.columns:
        return text.schema

    def resolve_types(type_masks: dict[int, int]) -> list[DataType]:
        type_by_mask = {
            mask: data_type for data_type, mask in INFERRED_TYPES.items()
        } | {None: NullType()}
        return [
            type_by_mask.get(type_masks.get(i), StringType())
            for i in range(len(text.columns))
        ]

    type_masks = _fitting_types(
        create_local_df(
            text.sparkSession, text.take(INFERENCE_SAMPLE_ROWS), text.schema
        )
    )
    mismatch_masks = _infer_types_for_mismatches(
        text, resolve_types(type_masks), prefilter
    )
    type_masks |= {
        i: mask & type_masks.get(i, mask) for i, mask in mismatch_masks.items()
    }
    data_types = (
        StringType() if data_type == NullType() else data_type
        for data_type in resolve_types(type_masks)
    )
    return StructType(list(map(StructField, text.columns, data_types)))


def typed_fields_sql(schema: StructType) -> list[str]:
    """Build SQL to cast string columns to their declared types. Invalid values become null."""
    fields = ((quoted(field.name), field.dataType) for field in schema)
    return [
        f"IF({_is_valid_for_type_sql(name, data_type)}, {_try_cast_sql(name, data_type)}, NULL) AS {name}"
        for name, data_type in fields
    ]


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_fields(line: str, schema: StructType) -> Column:
    """Parse a CSV line into the columns of ``schema``, followed by ``UNPARSED``.

    Uses a Spark generator so that a later filter cannot inline the parse once per referenced field.
    """
    options = {**DIALECT, "columnNameOfCorruptRecord": UNPARSED}
    parse_schema = StructType([*schema, *string_schema([UNPARSED])])
    return inline(array(from_csv(line, parse_schema.toDDL(), options)))


def line_pattern(schema: StructType) -> str:
    """Build a regex matching lines with one field per column, each empty or in its type's format.

    Spark's parser alone is more lenient: it reads ``1d`` as a double and a date as a timestamp.
    """
    return "^" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return ANY_FIELD_PATTERN
    pattern = _value_pattern(data_type)
    return f'(?>{pattern}|"(?:{pattern})?"|)'


def _value_pattern(data_type: DataType) -> str:
    for base_type, pattern in FIELD_PATTERNS.items():
        if isinstance(data_type, base_type):
            return pattern
    raise SchemaError(f"A CSV field cannot be declared as {data_type.simpleString()}")


def _matches_format_sql(column: str, data_type: DataType) -> str:
    pattern = (
        _TIMESTAMP_PATTERN
        if isinstance(data_type, TimestampType)
        else _value_pattern(data_type)
    )
    return rf"{column} RLIKE r'^(?:{pattern})\z'"


def _is_valid_for_type_sql(column: str, data_type: DataType) -> str:
    """Build a SQL predicate that validates a string against the type's format and range."""
    if isinstance(data_type, StringType):
        return "true"
    cast_sql = _try_cast_sql(column, data_type)
    is_float = isinstance(data_type, FractionalType)
    in_range = (
        f"abs({cast_sql}) != DOUBLE('inf')" if is_float else f"{cast_sql} IS NOT NULL"
    )
    return f"{_matches_format_sql(column, data_type)} AND {in_range}"


def _fitting_types(text: DataFrame) -> dict[int, int]:
    """Map column positions to bitmasks of compatible ``INFERRED_TYPES``, omitting null columns."""
    cases = " ".join(
        f"WHEN {_is_valid_for_type_sql(VALUE, data_type)} THEN {mask}"
        for data_type, mask in INFERRED_TYPES.items()
    )
    values_df = unpivot_expressions(text, map(quoted, text.columns)).filter(
        isnotnull(VALUE)
    )
    return dict(
        values_df.groupBy(POSITION)
        .agg(expr(f"bit_and(CASE {cases} ELSE 0 END)"))
        .collect()
    )


def _infer_types_for_mismatches(
    text: DataFrame, sampled_types: Sequence[DataType], prefilter: RowPrefilter | None
) -> dict[int, int]:
    """Return the ``_fitting_types`` bitmasks for rows that may not match the sampled types."""
    if prefilter:
        names = [f"_{i}" for i in range(len(sampled_types))]
        broken_marker = when(isnull(LINE), "").alias("_broken")
        candidates_df = (
            prefilter(sampled_types)
            .select(parse_fields(LINE, string_schema(names)), broken_marker)
            .drop(UNPARSED)
        )
        type_masks = _fitting_types(
            candidates_df.filter(
                f"isnotnull(_broken) OR NOT {_row_matches_types_sql(names, sampled_types)}"
            )
        )
        if candidates_df.columns.index("_broken") not in type_masks:
            return type_masks
    return _fitting_types(
        text.filter(f"NOT {_row_matches_types_sql(text.columns, sampled_types)}")
    )


def _row_matches_types_sql(names: Sequence[str], data_types: Sequence[DataType]) -> str:
    """Build a predicate true only for rows matching the types, using one regex per numeric type."""
    predicates = ["true"]
    for data_type in dict.fromkeys(data_types):
        columns = [
            quoted(name)
            for name, column_type in zip(names, data_types)
            if column_type == data_type
        ]
        if data_type in _FAST_PATH_PATTERNS:
            joined = f"array_join({array_sql(columns)}, ',', '') || ','"
            predicates.append(
                rf"{joined} RLIKE r'^(?:(?:{_FAST_PATH_PATTERNS[data_type]})?+,){{{len(columns)}}}+\z'"
            )
        elif data_type in INFERRED_TYPES:
            predicates += [
                f"({column} IS NULL OR {_is_valid_for_type_sql(column, data_type)})"
                for column in columns
            ]
    return without_codegen(" AND ".join(predicates))


def _try_cast_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, TimestampType):
        utc_sql = f"concat(TRY_CAST({column} AS TIMESTAMP_NTZ), 'Z')"
        column = rf"IF({column} RLIKE r'{_TIMEZONE_PATTERN}\z', {column}, {utc_sql})"
    return f"TRY_CAST({column} AS {data_type.simpleString()})"
