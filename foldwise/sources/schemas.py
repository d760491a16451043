"""Schema definitions for the jobs' input tables."""

VECTOR_WIDTH = 40
TARGETS = ("views", "votes", "comments")
LOAN_FEATURE_COLUMNS = tuple(f"f{number}" for number in range(1, 41))
RESULT_LIST_TYPE = "ARRAY<STRUCT<url_id: BIGINT, domain_id: BIGINT>>"

SCHEMAS = {
    "search_sessions": "session_id BIGINT, day_no BIGINT, user_id BIGINT",
    "search_pages": (
        "session_id BIGINT, time_passed BIGINT, record_type STRING, serp_id BIGINT,"
        f" query_id BIGINT, terms STRING, results {RESULT_LIST_TYPE}"
    ),
    "search_clicks": "session_id BIGINT, time_passed BIGINT, serp_id BIGINT, url_id BIGINT",
    "search_log": "line_no BIGINT, line STRING",
    "passengers": (
        "passenger_id BIGINT, survived INT, pclass INT, full_name STRING, sex STRING, age DOUBLE,"
        " sibsp INT, parch INT, ticket STRING, fare DOUBLE, cabin STRING, embarked STRING"
    ),
    "issues": (
        "issue_id BIGINT, latitude DOUBLE, longitude DOUBLE, summary STRING, description STRING,"
        " num_votes INT, num_comments INT, num_views INT, source_name STRING,"
        " created_time TIMESTAMP_NTZ, tag_type STRING"
    ),
    "tag_codes": "tag_type STRING, tag_code INT, fill_order INT",
    "dense_vectors": "vector_id BIGINT, class_label INT, features ARRAY<DOUBLE>",
    "loans": f"loan_id BIGINT, {' DOUBLE, '.join(LOAN_FEATURE_COLUMNS)} DOUBLE, loss DOUBLE",
    "csv_records": "record_id BIGINT, feed STRING, record_text STRING",
    "class_scores": (
        "case_id BIGINT, model_name STRING, run_no INT, class_label INT, p0 DOUBLE, p1 DOUBLE"
    ),
    "count_forecasts": (
        "case_id BIGINT, model_name STRING, target_name STRING, fold INT, actual INT,"
        " log_forecast DOUBLE"
    ),
}
