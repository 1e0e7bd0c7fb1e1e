"""Small input tables covering ties, missing values, boundary values and skewed keys.

All cards, devices, email domains and corrupted CSV lines are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime
from itertools import accumulate, count

import pyarrow as pa

from riskloom.functions.clock import DAY, HOUR, WEEK
from riskloom.names import DATASETS, ID
from tests.support import INPUT_SCHEMAS, NAN, timestamp_at, make_capture, make_payment

PAYMENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    300,
    599,
    600,
    600,
    601,
    HOUR - 1,
    HOUR,
    DAY - HOUR,
    DAY,
] * 3 + [WEEK]
TEXTS = [
    None,
    "",
    " ",
    "(none)",
    "alpha",
    " Alpha ",
    "ALPHA",
    "béta",
    "BÉTA",
    'a,"b"',
    "zeta",
]
VALUES_BY_TYPE = {
    pa.float64(): [None, NAN, 0.0, -0.0, 1.0, 1.0, -2.5, 7.25, 300.0],
    pa.int32(): [None, 0, 1, 1, 2, 50],
    pa.bool_(): [None, True, False],
    pa.string(): TEXTS,
}
VALUES_BY_NAME = {
    "isFraud": [0, 0, 0, 0, 1, 1, None],
    "TransactionAmt": [None, NAN, 0.0, -3.125, 0.125, 1.005, 20.0, 20.0, 99.99, 4000.0],
    "card1": [7] * 30 + [None] * 4 + [-4, *range(100, 130)],
    "addr1": [None, NAN, 0.0, -0.0, 204.0, 315.0],
    "V2": [5.0],
    "V3": [None],
    "V4": [1e9, 1e9 + 1000, 1e9 + 4000],
    "id_30": [None, "", "OS", " Some OS 10.2 ", "7 up", "os 1234567890", "os ٣ 007"],
    "id_31": [None, "viewer", "VIEWER 63.0 for os 4"],
    "id_33": [None, "1920x1080", " 800X600 ", "0x0", "123456x1", "12x", "1x2x3"],
    "DeviceKey": ["kiosk"] * 10
    + ["KIOSK", "", None, *(f"device-{n}" for n in range(20))],
}
DISTANCES_AS_TEXT = [None, "", "7.0", " 12.0 ", "2.5e2", "NaN", "n/a", "1,250.0"]
CAPTURE_LAGS = [0, 30, -HOUR, HOUR, HOUR + 1e-6, -HOUR - 1, 40 * DAY, -35 * DAY]
VALID_SCORES = [0.0, 0.07, 0.1, 0.29, 0.3, 0.5, 0.5, 0.57, 0.9, 1.0]
INVALID_SCORES = [None, NAN, -0.1, 1.1]
VERDICTS = ["fraud", "fraud", " FRAUD ", "cleared", "Cleared", "pending", "", None]
# (run_id, model_id, from_day, to_day). Run 5 has no predictions.
RUNS = [
    (1, 1, 0, 30),
    (2, 1, 20, 99),
    (3, 2, 0, 99),
    (4, 3, 10, 40),
    (5, 3, 0, 5),
    (6, 2, 9, 3),
]
UNLISTED_RUN, CLEAN_RUN, UNKNOWN_ID = 9, 2, 42


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    train = _generate_payments(
        rng, "train_transaction", first_id=5_000_000_000, start=20 * DAY, size=200
    )
    test = _generate_payments(
        rng, "test_transaction", first_id=5_050_000_000, start=60 * DAY, size=120
    )
    tables = {
        "train_transaction": _add_duplicates(rng, train) + [train[3]] * 110,
        "test_transaction": _add_duplicates(rng, test) + [test[3]] * 65,
        "train_identity": _add_duplicates(
            rng, _generate_captures(rng, "train_identity", train)
        ),
        "test_identity": _add_duplicates(
            rng, _generate_captures(rng, "test_identity", test)
        ),
        "past_predictions": _add_duplicates(rng, _generate_predictions(rng, train)),
        "fraud_reports": _add_duplicates(rng, _generate_reports(rng, train + test)),
        "saved_models": [_generate_model(rng, model_id) for model_id in (1, 2, 3)],
        "scoring_runs": [
            dict(
                zip(
                    INPUT_SCHEMAS["scoring_runs"].names,
                    (*run, timestamp_at(run[-1] * DAY)),
                )
            )
            for run in RUNS
        ],
    }
    return tables | {"csv_lines": _generate_csv_lines(rng, tables)}


def _generate_column_values(rng: random.Random, table_name: str) -> dict:
    row = {}
    for field in INPUT_SCHEMAS[table_name]:
        if (table_name, field.name) == ("test_transaction", "dist2"):
            row[field.name] = rng.choice(DISTANCES_AS_TEXT)
        elif choices := VALUES_BY_NAME.get(field.name, VALUES_BY_TYPE.get(field.type)):
            row[field.name] = rng.choice(choices)
    return row


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_payments(
    rng: random.Random, table_name: str, first_id: int, start: int, size: int
) -> list[dict]:
    event_times = accumulate(rng.choices(PAYMENT_GAPS_SECONDS, k=size), initial=start)
    return [
        make_payment(
            first_id + 200_000 * index,
            seconds,
            **_generate_column_values(rng, table_name),
        )
        | {"posted_at": timestamp_at(seconds + rng.choice([0, 0, 0, 20 * DAY]))}
        for index, seconds in enumerate(event_times)
    ]


def _generate_captures(
    rng: random.Random, table_name: str, payments: list[dict]
) -> list[dict]:
    events = [(None, 0), (None, 5), (UNKNOWN_ID, 0)]
    events += [
        (payments[8][ID], payments[8]["TransactionDT"] + 100 * n) for n in range(60)
    ]
    for payment in [payments[3], *rng.sample(payments[9:], len(payments) // 2)]:
        lags = rng.sample(CAPTURE_LAGS, rng.choice([1, 1, 1, 2]))
        events += [(payment[ID], payment["TransactionDT"] + lag) for lag in lags]
    return [
        make_capture(*event, **_generate_column_values(rng, table_name))
        for event in events
    ]


def _generate_predictions(rng: random.Random, payments: list[dict]) -> list[dict]:
    rows = []
    for run_id in (1, 2, 3, 4, 6, UNLISTED_RUN):
        ids = [payment[ID] for payment in payments] + [UNKNOWN_ID]
        scores = VALID_SCORES + [rng.random() for _ in range(15)]
        if run_id != CLEAN_RUN:
            ids, scores = ids + [None] * (run_id % 2) * 9, scores + INVALID_SCORES
        rows += [
            {
                ID: rng.choice(ids),
                "fraud_probability": rng.choice(scores),
                "run_id": run_id,
                "scored_at": timestamp_at(
                    rng.choice([0, 599.999999, 600, 1799, 1800, 5000])
                ),
            }
            for _ in range(150)
        ]
    return rows


def _generate_reports(rng: random.Random, payments: list[dict]) -> list[dict]:
    ids = (
        [payment[ID] for payment in payments[::3]]
        + [payments[-9][ID]] * 50
        + [None, UNKNOWN_ID] * 3
    )
    return [
        {
            "report_id": report_id,
            ID: rng.choice(ids),
            "verdict": rng.choice(VERDICTS),
            "channel": rng.choice(TEXTS),
            "reported_at": timestamp_at(
                rng.choice(payments)["TransactionDT"] + rng.choice([0, 0, WEEK])
            ),
        }
        for report_id in range(300)
    ]


def _generate_model(rng: random.Random, model_id: int) -> dict:
    features = [
        "C1",
        "C2",
        "dist2",
        "D15",
        "V1",
        "id_01",
        "id_05",
        "id_09",
        "c1",
        "retired",
    ]
    terms = [
        {"feature": name, "weight": rng.choice([0.5, 0.5, -0.25, 4])}
        for name in features
    ]
    saved_at = timestamp_at((20 + 10 * model_id) * DAY)
    return {
        "model_id": model_id,
        "saved_at": saved_at,
        "intercept": -3.3,
        "terms": terms,
    }


def _generate_csv_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate the lines of a clean, a corrupted and a header-only CSV file for each dataset."""
    rows, file_ids = [], count(1)
    for dataset in DATASETS:
        column_names = INPUT_SCHEMAS[dataset].names
        records = [
            [_format_csv_field(row[name]) for name in column_names]
            for row in tables[dataset][:60]
        ]
        corrupt_records = [
            [],
            records[0][:5],
            [*records[1], "surplus"],
            ["", *records[2][1:]],
        ]
        corrupt_records += [[*records[3], ""], records[4][:-1]]
        for bad_value in ["?", "?", "12,50", "007", "1.5", "unknown"]:
            record = list(rng.choice(records))
            record[rng.choice([3, 4, 20, len(column_names) - 1])] = bad_value
            corrupt_records.append(record)
        for file_records in (records, corrupt_records, []):
            file_metadata = {"file_id": next(file_ids), "dataset": dataset}
            lines = enumerate(
                map(_format_csv_line, [column_names, *file_records]), start=1
            )
            rows += [
                file_metadata | {"line_no": line_no, "line": line}
                for line_no, line in lines
            ]
    return rng.sample(rows, len(rows))


def _format_csv_field(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, bool):
        return str(value).lower()
    return "" if value is None else "NaN" if value is NAN else str(value)


def _format_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
