"""Registry of the batch jobs that can be run by name, listed in study order."""

from wardcast.plans import (
    cohort,
    estimates,
    evaluation,
    exploration,
    features,
    ingest,
    selection,
    sites,
    study,
    training,
)

_JOBS = (
    study.readmission_study,
    ingest.csv_cohort,
    ingest.delivered_cohort,
    ingest.csv_scan,
    ingest.csv_column_types,
    ingest.canonical_headers,
    ingest.validate_sources,
    ingest.attach_targets,
    cohort.clean_cohort,
    cohort.first_encounter_per_patient,
    cohort.sentinels_to_null,
    cohort.age_midpoint,
    cohort.sorted_encounters,
    cohort.cohort_upsert,
    cohort.cohort_funnel,
    cohort.outcome_labels,
    cohort.table_shapes,
    exploration.profile_report,
    exploration.class_distribution,
    exploration.histogram_by_class,
    exploration.box_stats_by_class,
    exploration.box_outliers_by_class,
    exploration.insulin_crosstab,
    exploration.correlation_matrix,
    exploration.missing_value_report,
    exploration.category_outcome_rates,
    exploration.top_correlated_features,
    exploration.readmitted_patients,
    features.training_set,
    features.mode_impute,
    features.category_vocabulary,
    features.feature_matrix,
    features.incomplete_rows,
    features.stratified_split,
    features.split_summary,
    features.stratified_kfold,
    features.scaler_statistics,
    features.class_weights,
    features.prepare_new_encounters,
    features.train_only_preparation,
    features.smote_oversample,
    features.model_inputs,
    features.column_modes,
    features.coded_categories,
    features.standardised_features,
    training.logistic_regression,
    training.logistic_coefficients,
    training.random_forest,
    training.boosted_trees,
    training.forest_importance,
    training.boosting_top_features,
    training.score_new_encounters,
    training.explain_scores,
    selection.model_report,
    selection.cross_validate,
    selection.tune_threshold,
    selection.out_of_fold_scores,
    selection.tune_forest_depth,
    selection.boosting_learning_curve,
    sites.site_validation,
    evaluation.evaluation_report,
    evaluation.classification_metrics,
    evaluation.confusion_matrix,
    evaluation.roc_curve,
    evaluation.roc_auc,
    evaluation.auc_difference_test,
    evaluation.calibrate_scores,
    evaluation.fold_summary,
    evaluation.threshold_sweep,
    evaluation.best_threshold,
    evaluation.recall_target_threshold,
    evaluation.validated_threshold,
    evaluation.follow_up_list,
    evaluation.subgroup_metrics,
    evaluation.held_out_comparison,
    evaluation.tuned_decisions,
    estimates.approx_quartiles_by_class,
    estimates.approx_roc_auc,
    estimates.approx_roc_curve,
    estimates.approx_cohort_size,
)

JOBS = {job.__name__: job for job in _JOBS}
