"""Parse free-text operating system, browser and screen fields into structured features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, nullif, regexp_extract, trim, when

from riskloom.functions.text import normalize_text
from riskloom.names import ID, SPLITS
from riskloom.operators.reshape import union_with_source
from riskloom.sources.tables import read_tables

SYSTEM = "id_30"
BROWSER = "id_31"
SCREEN = "id_33"

NAME_PATTERN = "^([^0-9]*)"
# Matches the first run of digits, unless it is long enough to overflow an int.
MAJOR_VERSION_PATTERN = "^[^0-9]*([0-9]{1,9})(?![0-9])"
SCREEN_PATTERN = r"^([0-9]{1,5})x([0-9]{1,5})\z"


def parse_devices(identity: DataFrame) -> DataFrame:
    """Extract OS and browser names, major versions and screen size from rows with a non-null ID."""
    return identity.filter(isnotnull(ID)).select(
        ID,
        *_parse_name_and_version("system", SYSTEM),
        *_parse_name_and_version("browser", BROWSER),
        *_parse_screen_size(SCREEN),
    )


def _parse_name_and_version(prefix: str, column: str) -> list[Column]:
    name = nullif(
        trim(regexp_extract(normalize_text(column), NAME_PATTERN, 1)), lit("")
    )
    major_version = regexp_extract(column, MAJOR_VERSION_PATTERN, 1).try_cast("int")
    return [name.alias(f"{prefix}_name"), major_version.alias(f"{prefix}_major")]


def _parse_screen_size(column: str) -> list[Column]:
    def extract_dimension(group: int) -> Column:
        return regexp_extract(normalize_text(column), SCREEN_PATTERN, group).try_cast(
            "int"
        )

    is_valid = (extract_dimension(1) > 0) & (extract_dimension(2) > 0)
    return [
        when(is_valid, extract_dimension(1)).alias("screen_width"),
        when(is_valid, extract_dimension(2)).alias("screen_height"),
    ]


def device_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the OS, browser and screen fields of both splits into model features."""
    tables = read_tables(spark, data_dir, *(f"{split}_identity" for split in SPLITS))
    return union_with_source("split", dict(zip(SPLITS, map(parse_devices, tables))))
