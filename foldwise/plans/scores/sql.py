"""DuckDB reference queries that give the expected results for the scoring job tests."""

# Check isfinite explicitly: DuckDB may skip a range filter using file statistics, which omit NaN.
VALID_P1 = "isfinite(p1) AND p1 BETWEEN 0 AND 1"
VALID_PAIR = f"isfinite(p0) AND p0 BETWEEN 0 AND 1 AND {VALID_P1}"

DECISIONS_CTE = f"""
decisions AS (
    SELECT *, if(p1 > p0, 1, 0) AS prediction FROM class_scores
    WHERE class_label IN (0, 1) AND {VALID_PAIR}
)"""


def _class_report_sql(
    group_by: str, prediction_col: str = "prediction", table: str = "decisions"
) -> str:
    return f"""
SELECT {group_by}, c AS class_label, count(*) FILTER (class_label = c) AS support,
       count(*) FILTER ({prediction_col} = c) AS n_predicted,
       count(*) FILTER (class_label = c AND {prediction_col} = c) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS precision_score,
       n_correct / greatest(support, 1) AS recall_score,
       2 * n_correct / greatest(support + n_predicted, 1) AS f1
FROM (SELECT *, unnest([0, 1]) AS c FROM {table}) GROUP BY {group_by}, c"""


def _metrics_sql(
    group_by: str, prediction_col: str = "prediction", table: str = "decisions"
) -> str:
    return f"""
SELECT {group_by}, sum(n_correct) / sum(support) AS accuracy, sum(k.f1 * class_label) AS f1,
       avg(k.f1) AS mean_f1, sum(k.f1 * support) / sum(support) AS weighted_f1
FROM ({_class_report_sql(group_by, prediction_col, table)}) k GROUP BY {group_by}"""


CLASS_REPORT = f"WITH {DECISIONS_CTE} {_class_report_sql('model_name')}"

METRIC_GAINS = f"""
WITH {DECISIONS_CTE},
majorities AS (
    SELECT *, if(avg(class_label) OVER (PARTITION BY model_name) >= 0.5, 1, 0) AS majority
    FROM decisions
)
SELECT model_name, unnest(['accuracy', 'f1', 'mean_f1', 'weighted_f1']) AS metric,
       unnest([m.accuracy, m.f1, m.mean_f1, m.weighted_f1]) AS score,
       unnest([b.accuracy, b.f1, b.mean_f1, b.weighted_f1]) AS baseline,
       100 * (score - baseline) / nullif(baseline, 0) AS gain_percent
FROM ({_metrics_sql("model_name")}) m
JOIN ({_metrics_sql("model_name", "majority", "majorities")}) b USING (model_name)"""

METRICS_HISTORY = f"""
WITH {DECISIONS_CTE}
SELECT run_no, model_name,
       round((100 * COLUMNS('accuracy|f1'))::DECIMAL(18, 10), 3)::DOUBLE
FROM ({_metrics_sql("run_no, model_name")})"""

CURVES = f"""
WITH scores AS (
    SELECT model_name, p1 AS threshold, count(*) FILTER (class_label = 1) AS ones,
           count(*) FILTER (class_label = 0) AS zeros
    FROM class_scores WHERE class_label IN (0, 1) AND {VALID_P1} GROUP BY ALL
)
SELECT model_name, row_number() OVER falling - 1 AS point_no, threshold,
       (sum(ones) OVER falling)::BIGINT AS true_positives,
       (sum(zeros) OVER falling)::BIGINT AS false_positives,
       if(point_no = 0, 1, true_positives / (true_positives + false_positives)) AS precision_score,
       true_positives / nullif(sum(ones) OVER whole, 0) AS recall_score,
       false_positives / nullif(sum(zeros) OVER whole, 0) AS false_positive_rate
FROM (SELECT * FROM scores UNION SELECT model_name, NULL, 0, 0 FROM scores)
WINDOW whole AS (PARTITION BY model_name),
       falling AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)"""

CURVE_AREAS = f"""
WITH points AS ({CURVES})
SELECT b.model_name, max(b.true_positives) AS n_positive, max(b.false_positives) AS n_negative,
       sum((b.false_positive_rate - a.false_positive_rate) * (b.recall_score + a.recall_score) / 2)
           AS roc_area,
       sum((b.recall_score - a.recall_score) * (b.precision_score + a.precision_score) / 2)
           AS pr_area
FROM points a JOIN points b ON a.model_name = b.model_name AND a.point_no + 1 = b.point_no
GROUP BY 1"""

SOFT_VOTES = f"""
SELECT case_id, (count(*) FILTER (votes))::INT AS n_votes, sum(p0) FILTER (votes) AS sum_p0,
       sum(p1) FILTER (votes) AS sum_p1, (round(sum_p1, 9) > round(sum_p0, 9))::INT AS prediction
FROM (SELECT *, {VALID_PAIR} AS votes FROM class_scores) GROUP BY 1"""

CONFIDENT_LABELS = f"""
WITH ruled AS (
    SELECT *, unnest(['any_of_five', 'all_of_five', 'any_of_two']) AS rule_name,
           unnest([0.99, 0.95, 0.95]::DOUBLE[]) AS threshold, unnest([1, 5, 1]) AS needed,
           {VALID_PAIR} AND (model_name IN ('forest', 'logistic')
               OR rule_name != 'any_of_two' AND model_name IN ('kernel', 'knn', 'naive_bayes'))
               AS votes
    FROM class_scores
    WHERE case_id NOT IN (SELECT case_id FROM class_scores WHERE class_label IN (0, 1))
)
SELECT case_id, rule_name, ['unsure', 'taken', 'conflict'][1 + zero + one] AS outcome,
       if(zero + one = 1, one, NULL) AS pseudo_label
FROM (SELECT case_id, rule_name,
             (count(*) FILTER (votes AND p0 >= threshold) >= needed)::INT AS zero,
             (count(*) FILTER (votes AND p1 >= threshold) >= needed)::INT AS one
      FROM ruled GROUP BY case_id, rule_name, needed)"""

FORECAST_ERRORS = """
SELECT model_name, coalesce(target_name, 'all') AS target_name, count(*) AS n_rows,
       sqrt(avg((greatest(log_forecast, 0) - ln(actual + 1.0)) ^ 2)) AS rmsle,
       sqrt(avg(ln(actual + 1.0) ^ 2)) AS zero_rmsle,
       avg(abs(greatest(exp(log_forecast) - 1, 0) - actual)) AS mae
FROM count_forecasts
WHERE target_name IN ('views', 'votes', 'comments') AND isfinite(log_forecast) AND actual >= 0
GROUP BY model_name, ROLLUP (target_name)"""

FOLD_SUMMARY = """
SELECT model_name, target_name, inverse, count(*)::INT AS n_folds, avg(e) AS mean_error,
       stddev_pop(e) AS error_deviation, min(e) AS min_error, max(e) AS max_error
FROM (SELECT model_name, target_name, inverse, fold,
             sqrt(avg((ln(greatest(exp(log_forecast) - cut, 0) + 1) - ln(actual + 1.0)) ^ 2)) AS e
      FROM (SELECT *, unnest(['plain', 'lowered']) AS inverse, unnest([1, 1.1]) AS cut
            FROM count_forecasts WHERE fold IS NOT NULL AND isfinite(log_forecast) AND actual >= 0)
      GROUP BY ALL)
GROUP BY ALL"""

BLENDED_FORECASTS = """
WITH means AS (
    SELECT case_id, target_name, count(*) AS n, greatest(exp(avg(log_forecast)) - 1, 0) AS blend
    FROM count_forecasts
    WHERE isfinite(log_forecast) AND target_name IN ('views', 'votes', 'comments') GROUP BY ALL
)
SELECT case_id, coalesce(sum(n), 0)::INT AS n_forecasts,
       max(blend) FILTER (target_name = 'views') AS num_views,
       max(blend) FILTER (target_name = 'votes') AS num_votes,
       max(blend) FILTER (target_name = 'comments') AS num_comments
FROM (SELECT DISTINCT case_id FROM count_forecasts) LEFT JOIN means USING (case_id) GROUP BY 1"""

FORECAST_SUMMARY = """
SELECT model_name, target_name, series, count(*) AS n_values, avg(v) AS mean_value,
       median(v) AS median_value, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, 'predicted' AS series, greatest(exp(log_forecast) - 1, 0) AS v
      FROM count_forecasts WHERE isfinite(log_forecast)
      UNION ALL
      SELECT *, 'actual', actual FROM count_forecasts WHERE actual >= 0)
GROUP BY ALL"""
