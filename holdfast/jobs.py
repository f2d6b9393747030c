"""Registry of jobs runnable by name. Each takes a SparkSession first and returns a DataFrame."""

from holdfast import flow
from holdfast.analysis import (
    engagement,
    exploration,
    health,
    lifecycle,
    revenue,
    signals,
    sketches,
    support,
)
from holdfast.audit import defects, lost_rows, repairs, review
from holdfast.ingest import history, loading, merges, monitoring, records
from holdfast.ml import (
    baseline,
    experiments,
    features,
    importance,
    inactivity,
    metrics,
    segments,
    splits,
    training,
)
from holdfast.plans import catalog, mart, refresh, snapshots, staging, warehouse
from holdfast.scoring import explanations, follow_up, portfolio, promotion, scenarios
from holdfast.streaming import alerts, answers, deliveries, kpis, tickets, usage

JOBS = (
    loading.raw_batch_load,
    loading.late_usage_append,
    merges.customer_upsert,
    merges.ticket_merge,
    history.customer_history,
    history.customers_after_batch,
    monitoring.landing_schema_report,
    monitoring.arrival_lag_profile,
    records.landing_validation,
    mart.ticket_features,
    mart.usage_features,
    mart.fct_customer_kpis,
    refresh.kpi_incremental_refresh,
    snapshots.kpi_snapshot_backfill,
    staging.stg_customers,
    staging.stg_tickets,
    staging.stg_usage,
    staging.stg_churn,
    warehouse.warehouse_build,
    warehouse.query_warehouse,
    warehouse.add_to_catalog,
    warehouse.superseded_folders,
    warehouse.compact_table,
    catalog.warehouse_catalog_publish,
    catalog.describe_warehouse,
    defects.quality_report,
    defects.key_integrity_report,
    defects.category_spellings,
    lost_rows.orphan_usage,
    lost_rows.duplicate_tickets,
    lost_rows.staging_rejects,
    lost_rows.mart_reconciliation,
    repairs.plan_overwrite_from_mrr,
    repairs.mrr_recovery,
    review.ticket_review_sample,
    engagement.cohort_retention,
    engagement.active_customers_daily,
    engagement.feature_adoption,
    engagement.usage_trend,
    lifecycle.onboarding_outcomes,
    lifecycle.silence_survival,
    exploration.analysis_frame,
    exploration.column_profile,
    exploration.numeric_profile,
    exploration.churn_distribution,
    exploration.plan_distribution,
    exploration.churn_rate_by_plan,
    exploration.feature_histograms,
    exploration.feature_box_stats,
    exploration.feature_outliers,
    exploration.approx_box_stats,
    exploration.churn_eda_report,
    exploration.write_report,
    health.health_score,
    health.health_band_outcomes,
    health.risk_bands,
    revenue.portfolio_kpis,
    revenue.mrr_movements,
    revenue.plan_migrations,
    signals.churn_drivers,
    signals.feature_correlations,
    signals.churn_rate_by_decile,
    signals.feature_drift,
    sketches.approx_active_customers,
    sketches.approx_heavy_customers,
    sketches.approx_raw_profile,
    support.ticket_trends,
    support.usage_around_critical_tickets,
    baseline.logistic_baseline,
    experiments.churn_cross_validation,
    experiments.extended_feature_model,
    experiments.churn_model_tuning,
    experiments.use_tuned_model,
    features.model_frame,
    features.class_weights,
    importance.feature_importance,
    inactivity.inactivity_forecast,
    metrics.classification_report,
    metrics.score_threshold_curve,
    segments.customer_segments,
    splits.stratified_split,
    training.churn_model_train,
    training.train_on_published_mart,
    training.holdout_predictions,
    training.model_quality_by_plan,
    training.score_calibration,
    explanations.score_explanations,
    follow_up.risk_band_changes,
    follow_up.score_backtest,
    portfolio.portfolio_scoring,
    portfolio.score_portfolio,
    portfolio.revenue_at_risk,
    portfolio.retention_worklist,
    promotion.model_promotion,
    promotion.saved_models,
    promotion.use_model,
    scenarios.scenario_validation,
    scenarios.scenario_scoring,
    scenarios.score_scenarios,
    scenarios.what_if_scoring,
    alerts.stream_inactivity_alerts,
    answers.stream_scenario_scoring,
    answers.score_scenario_stream,
    kpis.stream_customer_kpis,
    deliveries.stream_raw_load,
    tickets.stream_ticket_dedup,
    usage.stream_daily_usage,
    usage.stream_quality_monitor,
    flow.raw_to_risk_run,
    flow.nightly_run,
    flow.deliveries_to_mart_run,
)
