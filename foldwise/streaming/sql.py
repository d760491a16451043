"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from foldwise.plans.scores.sql import DECISIONS_CTE
from foldwise.plans.search.sql import (
    CLICK_ENTROPY,
    GATED_ENTRIES,
    HISTORY_CTES,
    PARSED_LINES,
    entries,
)

SESSION_SUMMARIES = f"""
WITH {PARSED_LINES}
SELECT session_id, arg_min(day_no, line_no) AS day_no, arg_min(user_id, line_no) AS user_id,
       count(DISTINCT serp_id) FILTER (kind = 'page') AS n_pages,
       count(*) FILTER (kind = 'click') AS n_clicks, count(*) AS n_lines,
       max(time_passed) AS last_time
FROM lines WHERE kind != 'rejected' GROUP BY 1"""

MATCHED_CLICKS = """
SELECT session_id, serp_id, c.time_passed AS click_time, url_id, query_id,
       list_position(list_transform(results, lambda r: r.url_id = c.url_id), true) AS shown_rank,
       results[shown_rank].domain_id AS domain_id
FROM search_clicks c JOIN (SELECT DISTINCT * FROM search_pages) USING (session_id, serp_id)"""

CLICKED_QUERY_ENTROPY = f"""
SELECT * EXCLUDE (shannon_entropy) FROM ({CLICK_ENTROPY}) WHERE n_clicks > 0"""

ARRIVING_PAGE_RANKING = (
    f"WITH {HISTORY_CTES}, {PARSED_LINES}, {entries('logged_pages')} {GATED_ENTRIES}"
)

CLASSIFIER_METRICS = f"""
WITH {DECISIONS_CTE}
SELECT model_name, count(*) FILTER (prediction = 1 AND class_label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND class_label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND class_label = 1) AS false_negatives,
       count(*) FILTER (prediction = 0 AND class_label = 0) AS true_negatives,
       avg((prediction = class_label)::INT) AS accuracy,
       2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
           AS f1
FROM decisions GROUP BY 1"""
