"""Every batch job against its reference SQL, run by DuckDB over the same
Parquet tables: on the smallest scale folder and on the odd folder, whose
rows carry nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from scorewright.plans import (applicant_reports, gated_load, gold_reports, loan_jobs, merge_jobs, monitoring_reports, raw_reports,
                               scoring_reports, validation_reports)
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows, duck_views

JOBS = [
    ("installment_ledger_build", loan_jobs.installment_ledger_build, loan_jobs.INSTALLMENT_LEDGER_BUILD_SQL),
    ("loan_loss_by_band", loan_jobs.loan_loss_by_band, loan_jobs.LOAN_LOSS_BY_BAND_SQL),
    ("application_history_build", merge_jobs.application_history_build, merge_jobs.APPLICATION_HISTORY_BUILD_SQL),
    ("walk_forward_backtest", validation_reports.walk_forward_backtest, validation_reports.WALK_FORWARD_BACKTEST_SQL),
    ("default_survival_curve", validation_reports.default_survival_curve, validation_reports.DEFAULT_SURVIVAL_CURVE_SQL),
    ("feature_information_value", validation_reports.feature_information_value, validation_reports.FEATURE_INFORMATION_VALUE_SQL),
    ("gated_file_load", gated_load.gated_file_load, gated_load.GATED_FILE_LOAD_SQL),
    ("row_count", raw_reports.row_count, raw_reports.ROW_COUNT_SQL),
    ("default_case_count", raw_reports.default_case_count, raw_reports.DEFAULT_CASE_COUNT_SQL),
    ("null_profile", raw_reports.null_profile, raw_reports.NULL_PROFILE_SQL),
    ("column_range", raw_reports.column_range, raw_reports.COLUMN_RANGE_SQL),
    ("sentinel_count", raw_reports.sentinel_count, raw_reports.SENTINEL_COUNT_SQL),
    ("exact_medians", raw_reports.exact_medians, raw_reports.EXACT_MEDIANS_SQL),
    ("string_length_check", raw_reports.string_length_check, raw_reports.STRING_LENGTH_CHECK_SQL),
    ("duplicate_application_audit", raw_reports.duplicate_application_audit,
     raw_reports.DUPLICATE_APPLICATION_AUDIT_SQL),
    ("late_arrival_profile", raw_reports.late_arrival_profile, raw_reports.LATE_ARRIVAL_PROFILE_SQL),
    ("seller_concentration", raw_reports.seller_concentration, raw_reports.SELLER_CONCENTRATION_SQL),
    ("bureau_coverage_by_seller", raw_reports.bureau_coverage_by_seller,
     raw_reports.BUREAU_COVERAGE_BY_SELLER_SQL),
    ("orphan_reference_check", raw_reports.orphan_reference_check, raw_reports.ORPHAN_REFERENCE_CHECK_SQL),
    ("correction_tie_audit", raw_reports.correction_tie_audit, raw_reports.CORRECTION_TIE_AUDIT_SQL),
    ("outcome_coverage_by_month", raw_reports.outcome_coverage_by_month,
     raw_reports.OUTCOME_COVERAGE_BY_MONTH_SQL),
    ("vintage_default_curve", raw_reports.vintage_default_curve, raw_reports.VINTAGE_DEFAULT_CURVE_SQL),
    ("silver_application_build", scoring_reports.silver_application_build,
     scoring_reports.SILVER_APPLICATION_BUILD_SQL),
    ("scored_application_build", scoring_reports.scored_application_build,
     scoring_reports.SCORED_APPLICATION_BUILD_SQL),
    ("residual_outlier_check", scoring_reports.residual_outlier_check, scoring_reports.RESIDUAL_OUTLIER_CHECK_SQL),
    ("anomaly_flag_distribution", scoring_reports.anomaly_flag_distribution,
     scoring_reports.ANOMALY_FLAG_DISTRIBUTION_SQL),
    ("post_impute_null_check", scoring_reports.post_impute_null_check, scoring_reports.POST_IMPUTE_NULL_CHECK_SQL),
    ("risk_score_v1_scoring", scoring_reports.risk_score_v1_scoring, scoring_reports.RISK_SCORE_V1_SCORING_SQL),
    ("score_summary", scoring_reports.score_summary, scoring_reports.SCORE_SUMMARY_SQL),
    ("percentile_cutoffs", scoring_reports.percentile_cutoffs, scoring_reports.PERCENTILE_CUTOFFS_SQL),
    ("risk_band_fixed_cutoffs", scoring_reports.risk_band_fixed_cutoffs,
     scoring_reports.RISK_BAND_FIXED_CUTOFFS_SQL),
    ("band_distribution", scoring_reports.band_distribution, scoring_reports.BAND_DISTRIBUTION_SQL),
    ("default_rate_by_band", scoring_reports.default_rate_by_band, scoring_reports.DEFAULT_RATE_BY_BAND_SQL),
    ("default_rate_by_ext2_bucket", scoring_reports.default_rate_by_ext2_bucket,
     scoring_reports.DEFAULT_RATE_BY_EXT2_BUCKET_SQL),
    ("default_rate_by_dti_bucket", scoring_reports.default_rate_by_dti_bucket,
     scoring_reports.DEFAULT_RATE_BY_DTI_BUCKET_SQL),
    ("scorecard_backtest", scoring_reports.scorecard_backtest, scoring_reports.SCORECARD_BACKTEST_SQL),
    ("band_monotonicity_check", scoring_reports.band_monotonicity_check,
     scoring_reports.BAND_MONOTONICITY_CHECK_SQL),
    ("candidate_scorecard_backtest", scoring_reports.candidate_scorecard_backtest,
     scoring_reports.CANDIDATE_SCORECARD_BACKTEST_SQL),
    ("scorecard_weight_search", scoring_reports.scorecard_weight_search,
     scoring_reports.SCORECARD_WEIGHT_SEARCH_SQL),
    ("band_lift", scoring_reports.band_lift, scoring_reports.BAND_LIFT_SQL),
    ("band_migration_v1_v2", scoring_reports.band_migration_v1_v2, scoring_reports.BAND_MIGRATION_V1_V2_SQL),
    ("score_decile_default_rates", scoring_reports.score_decile_default_rates,
     scoring_reports.SCORE_DECILE_DEFAULT_RATES_SQL),
    ("monthly_portfolio_trend", scoring_reports.monthly_portfolio_trend,
     scoring_reports.MONTHLY_PORTFOLIO_TREND_SQL),
    ("monthly_cutoff_drift", scoring_reports.monthly_cutoff_drift, scoring_reports.MONTHLY_CUTOFF_DRIFT_SQL),
    ("fit_scoring_parameters", scoring_reports.fit_scoring_parameters, scoring_reports.FIT_SCORING_PARAMETERS_SQL),
    ("score_stability_by_month", monitoring_reports.score_stability_by_month,
     monitoring_reports.SCORE_STABILITY_BY_MONTH_SQL),
    ("seller_band_mix", monitoring_reports.seller_band_mix, monitoring_reports.SELLER_BAND_MIX_SQL),
    ("band_rate_confidence", monitoring_reports.band_rate_confidence, monitoring_reports.BAND_RATE_CONFIDENCE_SQL),
    ("score_auc_by_month", monitoring_reports.score_auc_by_month, monitoring_reports.SCORE_AUC_BY_MONTH_SQL),
    ("seller_score_auc", monitoring_reports.seller_score_auc, monitoring_reports.SELLER_SCORE_AUC_SQL),
    ("approval_cutoff_tradeoff", monitoring_reports.approval_cutoff_tradeoff,
     monitoring_reports.APPROVAL_CUTOFF_TRADEOFF_SQL),
    ("band_transition_by_month", applicant_reports.band_transition_by_month,
     applicant_reports.BAND_TRANSITION_BY_MONTH_SQL),
    ("applicant_history_features", applicant_reports.applicant_history_features,
     applicant_reports.APPLICANT_HISTORY_FEATURES_SQL),
    ("dim_loan_type", gold_reports.dim_loan_type, gold_reports.DIM_LOAN_TYPE_SQL),
    ("band_by_contract_summary", gold_reports.band_by_contract_summary, gold_reports.BAND_BY_CONTRACT_SUMMARY_SQL),
    ("fact_row_reconciliation", gold_reports.fact_row_reconciliation, gold_reports.FACT_ROW_RECONCILIATION_SQL),
    ("gold_row_loss_audit", gold_reports.gold_row_loss_audit, gold_reports.GOLD_ROW_LOSS_AUDIT_SQL),
    ("portfolio_kpis", gold_reports.portfolio_kpis, gold_reports.PORTFOLIO_KPIS_SQL),
    ("portfolio_mix", gold_reports.portfolio_mix, gold_reports.PORTFOLIO_MIX_SQL),
    ("portfolio_trend", gold_reports.portfolio_trend, gold_reports.PORTFOLIO_TREND_SQL),
    ("default_rate_by_segment", gold_reports.default_rate_by_segment, gold_reports.DEFAULT_RATE_BY_SEGMENT_SQL),
    ("dti_vs_risk_score", gold_reports.dti_vs_risk_score, gold_reports.DTI_VS_RISK_SCORE_SQL),
    ("filtered_kpis", gold_reports.filtered_kpis, gold_reports.FILTERED_KPIS_SQL),
    ("default_rate_vs_benchmark", gold_reports.default_rate_vs_benchmark,
     gold_reports.DEFAULT_RATE_VS_BENCHMARK_SQL),
    ("segment_target_gap", gold_reports.segment_target_gap, gold_reports.SEGMENT_TARGET_GAP_SQL),
    ("application_correction_merge", merge_jobs.application_correction_merge,
     merge_jobs.APPLICATION_CORRECTION_MERGE_SQL),
    ("outcome_label_upsert", merge_jobs.outcome_label_upsert, merge_jobs.OUTCOME_LABEL_UPSERT_SQL),
    ("rescoring_after_corrections", merge_jobs.rescoring_after_corrections,
     merge_jobs.RESCORING_AFTER_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    df = job(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    con = duck_views(folder)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert_same_rows(actual, expected, df.columns)
