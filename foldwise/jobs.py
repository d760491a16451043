"""Job registry, keyed by function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from foldwise.plans.issues import attention as issue_attention
from foldwise.plans.issues import comparison as issue_comparison
from foldwise.plans.issues import counts as issue_counts
from foldwise.plans.issues import delivery as issue_delivery
from foldwise.plans.issues import features as issue_features
from foldwise.plans.issues import formulas as issue_formulas
from foldwise.plans.issues import ingest as issue_ingest
from foldwise.plans.issues import profiles as issue_profiles
from foldwise.plans.issues import samples as issue_samples
from foldwise.plans.issues import scorer_search as issue_scorers
from foldwise.plans.issues import tagging as issue_tagging
from foldwise.plans.issues import text as issue_text
from foldwise.plans.issues import topics as issue_topics
from foldwise.plans.issues import tree_count as issue_tree_count
from foldwise.plans.issues import views as issue_views
from foldwise.plans.loans import features as loan_features
from foldwise.plans.loans import ingest as loan_ingest
from foldwise.plans.loans import regression as loan_regression
from foldwise.plans.passengers import classifiers as passenger_classifiers
from foldwise.plans.passengers import features as passenger_features
from foldwise.plans.passengers import hashed as passenger_hashed
from foldwise.plans.passengers import ingest as passenger_ingest
from foldwise.plans.passengers import samples as passenger_samples
from foldwise.plans.passengers import self_training as passenger_self_training
from foldwise.plans.passengers import svm_search as passenger_svm_search
from foldwise.plans.scores import classifiers as score_classifiers
from foldwise.plans.scores import forecasts as score_forecasts
from foldwise.plans.search import history as search_history
from foldwise.plans.search import ranking as search_ranking
from foldwise.plans.search import raw_log as search_raw_log
from foldwise.plans.vectors import classifiers as vector_classifiers
from foldwise.plans.vectors import ensembles as vector_ensembles
from foldwise.plans.vectors import features as vector_features
from foldwise.plans.vectors import forests as vector_forests
from foldwise.plans.vectors import ingest as vector_ingest
from foldwise.plans.vectors import neighbours as vector_neighbours
from foldwise.streaming import scoring as stream_scoring
from foldwise.streaming import search as stream_search

type Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        issue_comparison.issue_regressor_comparison,
        issue_counts.issue_count_regression,
        issue_counts.issue_count_ensemble,
        issue_delivery.issue_delivery_scoring,
        issue_scorers.issue_scorer_search,
        issue_topics.issue_latent_topics,
        issue_attention.issue_viewed_classifier,
        issue_counts.issue_retag_and_predict,
        issue_features.issue_feature_table,
        issue_features.issue_time_features,
        issue_features.issue_one_hot,
        issue_formulas.issue_formula_scores,
        issue_formulas.issue_formula_search,
        issue_ingest.issue_csv_ingest,
        issue_ingest.issue_delivery_upsert,
        issue_profiles.issue_value_counts,
        issue_profiles.issue_count_summary,
        issue_profiles.issue_target_scaling,
        issue_profiles.issue_zero_baseline,
        issue_profiles.issue_text_length_export,
        issue_samples.issue_holdout_splits,
        issue_samples.issue_bernoulli_sample,
        issue_tagging.issue_tag_imputation,
        issue_text.issue_term_counts,
        issue_text.issue_text_svd,
        issue_text.issue_tfidf,
        issue_text.issue_hashed_text,
        issue_tree_count.issue_tree_count_search,
        issue_views.issue_adaboost_views,
        issue_views.issue_robust_regression,
        issue_views.issue_isotonic_views,
        issue_views.issue_feature_selection,
        issue_views.issue_views_cross_validation,
        loan_features.loan_impute_and_scale,
        loan_features.approx_loan_medians,
        loan_ingest.loan_csv_type_inference,
        loan_regression.loan_loss_prediction,
        loan_regression.loan_delivery_scoring,
        loan_regression.loan_linear_cross_validation,
        loan_regression.loan_penalized_regression,
        passenger_classifiers.passenger_classifier_comparison,
        passenger_classifiers.passenger_nested_grid_search,
        passenger_classifiers.passenger_tuned_predictions,
        passenger_classifiers.passenger_feature_importance,
        passenger_hashed.passenger_hashed_classifier,
        passenger_svm_search.passenger_svm_family_search,
        passenger_features.passenger_name_fields,
        passenger_features.passenger_category_codes,
        passenger_features.passenger_impute_overall,
        passenger_features.passenger_impute_by_class,
        passenger_features.passenger_target_encoding,
        passenger_features.passenger_fold_target_encoding,
        passenger_features.passenger_map_vectors,
        passenger_features.passenger_hashed_features,
        passenger_features.passenger_feature_sets,
        passenger_ingest.passenger_csv_ingest,
        passenger_samples.passenger_seeded_shuffle,
        passenger_samples.passenger_balanced_sample,
        passenger_samples.passenger_proportional_sample,
        passenger_self_training.passenger_self_training,
        score_classifiers.score_metrics_and_gain,
        score_classifiers.score_class_report,
        score_classifiers.metrics_history_append,
        score_classifiers.score_curves,
        score_classifiers.score_curve_areas,
        score_classifiers.approx_roc_area,
        score_classifiers.score_soft_vote,
        score_classifiers.score_confident_labels,
        score_forecasts.forecast_errors,
        score_forecasts.forecast_fold_summary,
        score_forecasts.forecast_blend,
        score_forecasts.forecast_summary,
        search_history.search_fact_table,
        search_history.search_count_tables,
        search_history.search_clicked_url_lists,
        search_history.search_click_entropy,
        search_history.search_top_urls,
        search_history.approx_frequent_queries,
        search_ranking.search_gated_rerank,
        search_ranking.search_personal_scores,
        search_ranking.search_rerank_by_domain,
        search_ranking.search_rerank_backtest,
        search_raw_log.search_log_split,
        search_raw_log.search_log_to_ranking,
        search_raw_log.search_counts_merge,
        vector_classifiers.vector_naive_bayes,
        vector_classifiers.vector_kernel_classifier,
        vector_classifiers.vector_logistic_regression,
        vector_classifiers.vector_weighted_linear_svm,
        vector_ensembles.vector_cross_validation,
        vector_ensembles.vector_stacking,
        vector_ensembles.vector_self_training,
        vector_ensembles.vector_self_training_tuning,
        vector_features.vector_unit_length,
        vector_features.vector_whitened_pca,
        vector_features.vector_fold_assignment,
        vector_forests.vector_forest_search,
        vector_forests.vector_delivery_scoring,
        vector_ingest.vector_csv_ingest,
        vector_neighbours.vector_knn_classify,
        vector_neighbours.approx_nearest_neighbours,
        vector_neighbours.vector_knn_grid_search,
        stream_scoring.stream_issue_scoring,
        stream_scoring.stream_classifier_metrics,
        stream_search.stream_search_log_split,
        stream_search.stream_page_click_join,
        stream_search.stream_click_entropy,
        stream_search.stream_rerank_pages,
    )
}
