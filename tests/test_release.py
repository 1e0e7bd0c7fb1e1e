"""Tests for the champion/challenger release gate: promotion, persistence and failed publishes."""

import random
from pathlib import Path

import numpy as np
import pytest

from riskloom.cli import main
from riskloom.errors import ContractError, LayerError
from riskloom.models.linear import get_all_models
from riskloom.names import DATASETS, ID, PROBABILITY
from riskloom.plans.flow import Folders, prepare_replay_folders
from riskloom.plans.release import (
    CUTOFF,
    ChampionChallengerPipeline,
    gated_model_release,
)
from riskloom.sources.tables import create_local_df, read_parquet, read_table, store
from tests.support import (
    timestamp_at,
    make_capture,
    get_parquet_mtimes,
    pairwise_auc,
    make_payment,
    to_sorted_rows,
    write_inputs,
)

PAYMENTS_TO_SCORE = [
    make_payment(900, C1=9, recurring=True),
    make_payment(901, C1=0, recurring=False),
]


def make_training_rows():
    """Build rows where ``C1`` correlates with fraud and ``recurring`` equals the label.

    Challengers cannot use ``recurring`` as a feature.
    """
    rng, rows = random.Random(1), []
    for transaction_id in range(200):
        is_fraud = transaction_id % 4 == 0
        columns = {
            "isFraud": int(is_fraud),
            "C1": rng.randrange(6) + 4 * is_fraud,
            "recurring": is_fraud,
        }
        rows.append(
            make_payment(transaction_id, CUTOFF * transaction_id // 160, **columns)
        )
    return rows


def inputs(tmp_path, train_rows, **weights):
    terms = [{"feature": name, "weight": weight} for name, weight in weights.items()]
    model = {
        "model_id": 7,
        "saved_at": timestamp_at(0),
        "intercept": -1.0,
        "terms": terms,
    }
    return write_inputs(
        tmp_path / "inputs",
        train_transaction=train_rows,
        test_transaction=PAYMENTS_TO_SCORE,
        test_identity=[make_capture(900, 1), make_capture(900, 2)],
        saved_models=[model, model | {"model_id": 3, "terms": []}],
    )


def create_gated_flow(spark, data_dir, folders):
    saved_models_df = read_table(spark, data_dir, "saved_models")
    return ChampionChallengerPipeline(
        spark, folders, multi_line=True, saved_models=saved_models_df
    )


def test_better_challenger_is_promoted_and_scores_match_saved_model(
    spark, tmp_path, folder
):
    data_dir = inputs(tmp_path, make_training_rows(), C1=-1.0, c1=9.0)
    holdout_rows = make_training_rows()[160:]
    output_paths = {name: str(tmp_path / name) for name in ("model", "predictions")}
    result = gated_model_release(
        spark, data_dir, folder, *output_paths.values()
    ).toArrow()
    pipeline = create_gated_flow(spark, data_dir, Folders.under(folder, **output_paths))
    decision = pipeline.decision()
    scores, labels = ([row[name] for row in holdout_rows] for name in ("C1", "isFraud"))
    assert decision.champion_auc == pytest.approx(1 - pairwise_auc(scores, labels))
    assert decision.challenger_auc > 0.85
    reported_decisions = set(
        to_sorted_rows(result, "champion_auc", "challenger_auc", "model_id")
    )
    assert reported_decisions == {(decision.champion_auc, decision.challenger_auc, 8)}

    model = decision.winner(spark)
    published_rows = to_sorted_rows(result, ID, PROBABILITY)
    log_odds = model.intercept + model.weights["C1"] * np.array([9, 9, 0])
    assert [row[1] for row in published_rows] == pytest.approx(
        np.exp(-np.logaddexp(0, -log_odds))
    )
    assert (
        to_sorted_rows(read_parquet(spark, output_paths["predictions"]))
        == published_rows
    )
    assert Path(decision.models_path).parent == Path(output_paths["model"])
    bronze_tables = pipeline.journal()[1][0].tables
    assert [(table.name, table.rows) for table in bronze_tables] == list(
        zip(DATASETS, (200, 0, 2, 2))
    )
    assert all(table.columns and table.seconds for table in bronze_tables)


def test_champion_is_retained_and_failed_publish_preserves_release(
    spark, tmp_path, folder
):
    data_dir = inputs(tmp_path, make_training_rows(), recurring=1.0)
    folders = prepare_replay_folders(spark, data_dir, folder)
    gate_args = ["--saved-models", f"{data_dir}/saved_models.parquet"]
    assert main(["flow", "--root", folder, "--raw", folders.raw, *gate_args]) == 0
    pipeline = create_gated_flow(spark, data_dir, folders)
    decision = pipeline.decision()
    published_mtimes = get_parquet_mtimes(folders.final)
    assert (decision.champion_auc, decision.model_id) == (1, 7)
    champion, challenger = get_all_models(read_parquet(spark, decision.models_path))
    assert (challenger.model_id, list(challenger.weights)) == (
        8,
        ["TransactionDT", "C1"],
    )

    pipeline = create_gated_flow(spark, inputs(tmp_path, [], recurring=-1.0), folders)
    pipeline.run("scoring", "scoring")
    invalid_df = create_local_df(
        spark, [(900, 1.5)], f"{ID} bigint, {PROBABILITY} double"
    )
    store(invalid_df, folders.predictions)
    with pytest.raises(LayerError) as exc_info:
        pipeline.resume()
    assert isinstance(exc_info.value.__cause__, ContractError)
    assert (pipeline.decision(), get_parquet_mtimes(folders.final)) == (
        decision,
        published_mtimes,
    )
    assert pipeline.decision().winner(spark) == champion
    pipeline.run("scoring")
    assert pipeline.decision().model_id == 8


@pytest.mark.parametrize(
    "kept",
    [[], range(157, 200), range(161)],
    ids=["no rows", "no fraud before the cutoff", "only fraud from the cutoff on"],
)
def test_champion_is_retained_when_train_or_holdout_lacks_a_class(
    spark, tmp_path, kept
):
    rows = make_training_rows()
    data_dir = inputs(tmp_path, [rows[index] for index in kept], recurring=1.0)
    expected = [(900, None, None, 7, 0.5)] * 2 + [
        (901, None, None, 7, pytest.approx(0.26894142))
    ]
    assert to_sorted_rows(gated_model_release(spark, data_dir)) == expected
