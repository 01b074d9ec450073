"""Registry of the batch jobs that can be run by name from the CLI."""

from dockcast.plans import (
    baselines,
    cutoff_features,
    dataset,
    drift,
    encodings,
    exports,
    features,
    flow_profiles,
    incremental,
    lags,
    occupancy,
    panel,
    quality,
    recursive,
    scaling,
    splits,
    stations,
    training,
    trips,
    walk_forward,
)

JOBS_BY_TOPIC = {
    "Input checks": (
        quality.input_audit,
        quality.panel_completeness,
        quality.station_day_gaps,
    ),
    "Panel": (
        trips.trip_log_prepare,
        trips.hourly_station_flows,
        trips.subscription_one_hot,
        stations.nearest_rail_station,
        stations.landmark_distances,
        panel.merged_panel_build,
    ),
    "Features": (
        features.feature_table_build,
        features.calendar_features,
        features.day_open_features,
        features.category_codes,
        lags.label_gap_fill,
        lags.sensor_outages,
        lags.row_lag_features,
        lags.dense_panel_repair,
        lags.lag_noise,
        scaling.complete_column_selection,
        scaling.standardized_features,
        scaling.feature_map,
        scaling.feature_quantile_bins,
    ),
    "Profiles as of a cutoff": (
        cutoff_features.cutoff_feature_build,
        cutoff_features.train_window_features,
        flow_profiles.trailing_trips,
        flow_profiles.flow_profile_slot,
        flow_profiles.flow_profile_weekday,
        flow_profiles.flow_profile_station,
        flow_profiles.flow_profiles_all_cutoffs,
        occupancy.observed_history,
        occupancy.station_slot_profile,
        occupancy.city_slot_profile,
        occupancy.slot_profiles_all_cutoffs,
        occupancy.leak_free_monthly_features,
        occupancy.empty_full_hotspots,
        encodings.target_encodings,
        encodings.leave_one_out_encodings,
    ),
    "Backtests of simple models": (
        splits.rolling_fold_splits,
        baselines.walk_forward_baseline,
        baselines.backtest_leaderboard,
        baselines.train_window_comparison,
        baselines.forecast_error_breakdown,
        baselines.forecast_error_quantiles,
        baselines.forecast_trace,
        recursive.recursive_lag_forecast,
    ),
    "Tree models": (
        dataset.fold_dataset_build,
        drift.model_input_drift,
        training.boosted_tree_fit,
        training.random_forest_fit,
        training.seed_ensemble_forecast,
        training.saved_model_scoring,
        training.boosting_learning_curve,
        training.feature_importance_ranking,
        training.boosted_parameter_search,
        training.feature_group_ablation,
        training.learning_target_comparison,
        recursive.recursive_forest_forecast,
        walk_forward.walk_forward_boosted,
        walk_forward.walk_forward_forest,
        walk_forward.walk_forward_model_scores,
        walk_forward.walk_forward_feedback_run,
        walk_forward.walk_forward_training_report,
    ),
    "Exports": (
        exports.panel_sorted_export,
        exports.template_alignment,
        exports.forecast_file_export,
    ),
    "Incremental updates": (
        incremental.panel_flow_upsert,
        incremental.feature_month_append,
        incremental.flow_profile_roll_forward,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
