"""Registry of the jobs available from the CLI.

A job takes a SparkSession and an input directory and returns a DataFrame. Jobs that also write
tables or models accept an ``output_dir`` argument.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.drift import categories as drift_categories
from riskloom.drift import scores as drift_scores
from riskloom.drift import shift_model, stability
from riskloom.evaluation import (
    ablation,
    backtest,
    bootstrap,
    calibration,
    comparison,
    metrics,
    thresholds,
)
from riskloom.features import (
    cards,
    categories,
    device_velocity,
    devices,
    fraud_rates,
    graph,
    holders,
    signals,
)
from riskloom.incremental import (
    backfill,
    card_profiles,
    current_scores,
    labels,
    silver_refresh,
)
from riskloom.models import (
    anomalies,
    behaviour,
    challengers,
    per_product,
    retraining,
    ridge,
    saved,
    selection,
)
from riskloom.plans import (
    bronze,
    declared_ingest,
    final,
    flow,
    gold,
    median_fill,
    recovery,
    release,
    scoring,
    silver,
    strict_join,
    vectors,
)
from riskloom.profiling import associations, gaps, sketches
from riskloom.quality import csv_conflicts, feature_audit, keys, runs
from riskloom.reports import channels, label_delay, losses, precedents, rules
from riskloom.streaming import bursts, identity_join, ingest, monitor
from riskloom.streaming import scoring as live_scoring

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        bronze.bronze_ingest,
        silver.silver_join_clean,
        gold.train_features,
        gold.aligned_test_features,
        scoring.scoring_fit_and_predict,
        final.final_publish,
        flow.end_to_end_scoring,
        recovery.resume_after_stop,
        release.gated_model_release,
        vectors.raw_to_feature_vectors,
        declared_ingest.declared_schema_ingest,
        strict_join.silver_strict_join,
        median_fill.silver_median_fill,
        runs.prediction_contract_report,
        runs.run_coverage_audit,
        feature_audit.feature_metadata_audit,
        keys.join_key_audit,
        csv_conflicts.csv_type_conflicts,
        gaps.zero_fill_profile,
        gaps.missing_pattern_groups,
        associations.feature_correlations,
        associations.feature_label_auc,
        sketches.approx_feature_quantiles,
        sketches.approx_column_cardinality,
        sketches.approx_heavy_keys,
        stability.feature_drift_psi,
        drift_categories.category_drift,
        drift_scores.score_drift_by_run,
        shift_model.train_test_shift_model,
        current_scores.scored_upsert,
        labels.label_merge,
        silver_refresh.silver_incremental_refresh,
        backfill.score_backfill,
        card_profiles.card_profile_versions,
        losses.review_queue,
        losses.expected_loss_rollup,
        label_delay.label_delay_cohorts,
        channels.report_channel_reliability,
        rules.fraud_rule_mining,
        precedents.similar_fraud_cases,
        metrics.model_metrics,
        metrics.segment_metrics,
        thresholds.threshold_sweep,
        thresholds.operating_points,
        thresholds.cumulative_gains,
        thresholds.cost_optimal_thresholds,
        calibration.calibration_bins,
        calibration.score_recalibration,
        comparison.model_comparison,
        bootstrap.auc_interval,
        ablation.feature_ablation,
        backtest.walk_forward_backtest,
        cards.card_velocity_features,
        cards.card_history_features,
        cards.card_known_fraud_asof,
        categories.category_encoding,
        fraud_rates.category_fraud_rates,
        device_velocity.device_velocity_features,
        devices.device_text_features,
        graph.card_device_rings,
        graph.card_risk_propagation,
        holders.cardholder_resolution,
        signals.signal_components,
        saved.score_with_saved_model,
        saved.header_repair_rescore,
        saved.score_reason_codes,
        challengers.class_weighted_scoring,
        challengers.categorical_model_scoring,
        challengers.boosted_trees_scoring,
        behaviour.behaviour_model_scoring,
        per_product.per_product_models,
        retraining.retrain_with_reports,
        ridge.model_odds_ratios,
        ridge.regularization_search,
        selection.forest_feature_selection,
        anomalies.anomaly_scoring,
        ingest.stream_csv_ingest,
        identity_join.stream_identity_join,
        live_scoring.stream_scoring,
        monitor.stream_score_monitor,
        bursts.stream_card_bursts,
    )
}


def writes_output(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
