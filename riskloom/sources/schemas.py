"""Declared schemas of the four source datasets."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.names import ID, LABEL

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Suffixes of the numeric identity columns; the remaining columns up to id_38 are strings.
NUMERIC_IDENTITY_FIELDS = {*range(1, 12), 13, 14, *range(17, 23), 24, 25, 26, 32}
# Five identity columns are named differently in the test dataset.
TEST_COLUMN_ALIASES = {
    "id_05": "id05",
    "id_06": "id06",
    "id_07": "id07",
    "id_08": "id08",
    "id_09": "ID09",
}


def _numbered_columns(
    prefix: str, count: int, data_type: DataType
) -> dict[str, DataType]:
    return {f"{prefix}{number}": data_type for number in range(1, count + 1)}


def _transaction_columns(
    *, labelled: bool, spans: int, signals: int
) -> dict[str, DataType]:
    return {
        ID: BIGINT,
        **({LABEL: INT} if labelled else {}),
        "TransactionDT": BIGINT,
        "TransactionAmt": DOUBLE,
        "ProductCD": STRING,
        "card1": BIGINT,
        "card2": DOUBLE,
        "card3": DOUBLE,
        "card4": STRING,
        "card5": DOUBLE,
        "card6": STRING,
        **_numbered_columns("addr", 2, DOUBLE),
        **_numbered_columns("dist", 2, DOUBLE),
        "P_emaildomain": STRING,
        "R_emaildomain": STRING,
        **_numbered_columns("C", 14, INT),
        **_numbered_columns("D", spans, DOUBLE),
        **_numbered_columns("M", 9, STRING),
        **_numbered_columns("V", signals, DOUBLE),
        "recurring": BOOLEAN,
        "posted_at": TIMESTAMP,
    }


def _identity_columns(aliases: dict[str, str]) -> dict[str, DataType]:
    id_columns = {
        f"id_{n:02}": DOUBLE if n in NUMERIC_IDENTITY_FIELDS else STRING
        for n in range(1, 39)
    }
    return {
        ID: BIGINT,
        **{
            aliases.get(name, name): data_type for name, data_type in id_columns.items()
        },
        "DeviceType": STRING,
        "DeviceInfo": STRING,
        "DeviceKey": STRING,
        "captured_at": TIMESTAMP,
    }


def _to_struct_type(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DECLARED_SCHEMAS = {
    "train_transaction": _to_struct_type(
        _transaction_columns(labelled=True, spans=15, signals=48)
    ),
    "train_identity": _to_struct_type(_identity_columns({})),
    "test_transaction": _to_struct_type(
        _transaction_columns(labelled=False, spans=14, signals=49)
        | {"dist2": STRING, "V1": BOOLEAN}
    ),
    "test_identity": _to_struct_type(_identity_columns(TEST_COLUMN_ALIASES)),
}
