"""Tests for SCD Type 2 card profiles: late data, replays and crashes. Email domains are synthetic."""

import pytest

from riskloom.functions.clock import DAY
from riskloom.incremental.card_profiles import CardProfiles, card_profile_versions
from riskloom.sources.snapshots import SnapshotTable
from riskloom.statements import get_job_sql
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    get_parquet_mtimes,
    make_payment,
    run_duckdb_query,
    to_sorted_rows,
    count_rows_written,
    write_inputs,
)

FEBRUARY = timestamp_at(40 * DAY)
MARCH = timestamp_at(70 * DAY)


def make_card_payment(
    transaction_id, seconds, region, email_domain=None, card=1, **columns
):
    return make_payment(
        transaction_id,
        seconds,
        card1=card,
        addr1=region,
        P_emaildomain=email_domain,
        **columns,
    )


@pytest.fixture
def load(spark, tmp_path_factory, folder):
    """Provide an incremental runner that checks against a full rebuild and returns card 1's versions."""

    def run_load(train, test=()):
        input_dir = tmp_path_factory.mktemp("payments")
        data_dir = write_inputs(
            input_dir, train_transaction=train, test_transaction=test
        )
        versions = card_profile_versions(spark, data_dir, folder).toArrow()
        assert_same_rows(
            versions, run_duckdb_query(data_dir, get_job_sql(card_profile_versions))
        )
        return [row[2:] for row in to_sorted_rows(versions) if row[0] == 1]

    return run_load


def test_late_rows_split_move_and_remove_versions(spark, load, folder):
    rows = [
        make_card_payment(1, 10, 1.0),
        make_card_payment(2, 30, 1.0),
        make_card_payment(3, 50, 2.0),
    ]
    assert load(rows) == [(1.0, None, 10, 50), (2.0, None, 50, None)]
    rows += [
        make_card_payment(4, 20, 3.0, posted_at=FEBRUARY),
        make_card_payment(5, 40, 2.0, posted_at=FEBRUARY),
    ]
    assert [version[2] for version in load(rows)] == [10, 20, 30, 40]
    rows += [make_card_payment(6, 20, 1.0, posted_at=MARCH)]
    assert load(rows) == [(1.0, None, 10, 40), (2.0, None, 40, None)]
    regions = [
        to_sorted_rows(CardProfiles(spark, folder).as_of(seconds), "region")
        for seconds in (9, 39, 40)
    ]
    assert regions == [[], [(1.0,)], [(2.0,)]]


def test_missing_values_create_no_new_version_and_test_rows_sort_after_train(load):
    train = [
        make_card_payment(1, 5, NAN, " "),
        make_card_payment(2, 6, 1.0, " A.example"),
        make_card_payment(3, 7, None, "a.example"),
    ]
    test = [
        make_card_payment(2, 6, 2.0),
        make_card_payment(1, 6, 3.0, "b.example"),
        make_card_payment(4, 8, 4.0, card=None),
    ]
    assert load(train * 2, test) == [(None, None, 5, 6), (2.0, "a.example", 6, None)]


def test_replay_writes_nothing_and_changed_month_is_reprocessed(load, folder):
    rows = [make_card_payment(n, n, 1.0, card=n) for n in range(1, 50)] + [
        make_card_payment(50, 40 * DAY, 2.0)
    ]
    initial_versions = load(rows)
    mtimes_before = get_parquet_mtimes(folder)
    assert load(rows * 2) == initial_versions
    assert get_parquet_mtimes(folder) == mtimes_before
    assert len(load([*rows, make_card_payment(51, 9, 3.0)])) == 3
    assert count_rows_written(f"{folder}/versions", mtimes_before) == 5
    assert load(rows) == initial_versions


def test_load_that_crashed_before_commit_is_not_applied_twice(load, monkeypatch):
    rows = [make_card_payment(1, 10, 1.0), make_card_payment(2, 20, 2.0)]
    original_replace = SnapshotTable.replace

    def fail_on_sightings_write(table, *args):
        if table.path.endswith("sightings"):
            raise OSError("Storage is gone")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Storage is gone"
    ):
        patch.setattr(SnapshotTable, "replace", fail_on_sightings_write)
        load(rows)
    assert len(load([*rows, make_card_payment(3, 20, 1.0, posted_at=FEBRUARY)])) == 1
