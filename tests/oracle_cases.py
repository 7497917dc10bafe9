"""Which job each DuckDB cross-check belongs to, and where its SQL lives."""

from importlib import resources

from aerocast.plans import case_series, forecast_errors, neighbours, research, sensors
from aerocast.sources import feature_export, readings, registry

CHECKS = {
    "validate_targets": (case_series.validate_targets_job, "aerocast.plans"),
    "filter_min_history": (case_series.filter_min_history_job, "aerocast.plans"),
    "first_station": (case_series.first_station_job, "aerocast.plans"),
    "lag_features": (case_series.lag_features_job, "aerocast.plans"),
    "latest_feature_row": (case_series.latest_feature_row_job, "aerocast.plans"),
    "dedupe_readings": (case_series.dedupe_readings_job, "aerocast.plans"),
    "rolling_stats": (case_series.rolling_stats_job, "aerocast.plans"),
    "read_station_registry": (registry.read_station_registry_job, "aerocast.sources"),
    "station_lookup_inner": (registry.station_lookup_inner_job, "aerocast.sources"),
    "readings_upsert_merge": (readings.readings_upsert_merge_job, "aerocast.sources"),
    "late_readings_report": (readings.late_readings_report_job, "aerocast.sources"),
    "station_daily_coverage": (readings.station_daily_coverage_job, "aerocast.sources"),
    "hourly_network_profile": (readings.hourly_network_profile_job, "aerocast.sources"),
    "readings_quarantine": (readings.readings_quarantine_job, "aerocast.sources"),
    "drop_invalid_readings": (feature_export.drop_invalid_readings_job, "aerocast.sources"),
    "derive_target": (feature_export.derive_target_job, "aerocast.sources"),
    "limit_cases": (feature_export.limit_cases_job, "aerocast.sources"),
    "project_weather_features": (feature_export.project_weather_features_job, "aerocast.sources"),
    "parse_engineered_weather": (feature_export.parse_engineered_weather_job, "aerocast.sources"),
    "fill_weather_defaults": (feature_export.fill_weather_defaults_job, "aerocast.sources"),
    "drop_incomplete_rows": (feature_export.drop_incomplete_rows_job, "aerocast.sources"),
    "build_feature_cases": (feature_export.build_feature_cases_job, "aerocast.sources"),
    "ingest_case_documents": (case_series.ingest_case_documents_job, "aerocast.plans"),
    "calendar_features": (case_series.calendar_features_job, "aerocast.plans"),
    "fill_gaps": (case_series.fill_gaps_job, "aerocast.plans"),
    "recent_stats": (case_series.recent_stats_job, "aerocast.plans"),
    "holdout_sample": (case_series.holdout_sample_job, "aerocast.plans"),
    "cross_station_mean": (case_series.cross_station_mean_job, "aerocast.plans"),
    "asof_nearest_weather": (case_series.asof_nearest_weather_job, "aerocast.plans"),
    "station_lookup_default": (registry.station_lookup_default_job, "aerocast.sources"),
    "parse_raw_weather": (case_series.parse_raw_weather_job, "aerocast.plans"),
    "case_weather_summary": (case_series.case_weather_summary_job, "aerocast.plans"),
    "case_inventory": (case_series.case_inventory_job, "aerocast.plans"),
    "union_years": (readings.union_years_job, "aerocast.sources"),
    "training_table": (research.training_table_job, "aerocast.plans"),
    "ensemble_blend": (research.ensemble_blend_job, "aerocast.plans"),
    "member_predictions": (research.member_predictions_job, "aerocast.plans"),
    "regression_metrics": (research.regression_metrics_job, "aerocast.plans"),
    "prediction_summary": (research.prediction_summary_job, "aerocast.plans"),
    "snapshot_features": (case_series.snapshot_features_job, "aerocast.plans"),
    "causal_row_features": (case_series.causal_row_features_job, "aerocast.plans"),
    "sequence_windows": (case_series.sequence_windows_job, "aerocast.plans"),
    "member_metrics": (research.member_metrics_job, "aerocast.plans"),
    "grade_r2": (research.grade_r2_job, "aerocast.plans"),
    "neighbour_agreement": (neighbours.neighbour_agreement_job, "aerocast.plans"),
    "late_data_forecast_cost": (forecast_errors.late_data_forecast_cost_job, "aerocast.plans"),
    "sensor_performance_report": (sensors.sensor_performance_report_job, "aerocast.plans"),
    "standard_scale": (lambda spark, d: research.standard_scale_job(spark, d).join(SCALE_FEATURES(spark), "feature"), "aerocast.plans"),
    "robust_scale": (lambda spark, d: research.robust_scale_job(spark, d).join(SCALE_FEATURES(spark), "feature"), "aerocast.plans"),
}

LISTED = ("pm10_hour", "pm10_lag_1", "pm10_rolling_mean_24", "temp_c", "wind_speed_ms", "wind_dir_deg", "rel_hum",
          "pressure_hpa", "temp_pm10hour_interaction", "wind_temp_interaction")


def SCALE_FEATURES(spark):
    # The SQL formulation states the scaler for ten listed columns only.
    return spark.createDataFrame([(f,) for f in LISTED], "feature string")


def sql(name: str) -> str:
    return resources.files(CHECKS[name][1]).joinpath(f"{name}.sql").read_text()
