"""DuckDB reference queries that the tests use to verify the issue jobs."""

from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.sql import SPLIT_RECORDS, is_optional_decimal, typed_fields_sql


def _days_before(reference_timestamp: str) -> str:
    diff_micros = (
        f"epoch_us(TIMESTAMP '{reference_timestamp}') - epoch_us(created_time)"
    )
    return f"CAST(floor(({diff_micros}) / 86400e6) AS INT)"


FLAGGED_ISSUES_CTE = f"""
marked AS (
    SELECT *, (num_votes >= 0 AND num_comments >= 0 AND num_views >= 0) IS NOT TRUE AS is_test,
           {_days_before("2013-10-01 00:00:00")} AS days_before,
           CAST(floor(days_before / 7) AS INT) AS weeks_before,
           CAST(hour(created_time) AS INT) AS hour_of_day
    FROM issues
),
training AS (SELECT * FROM marked WHERE NOT is_test),
targets AS (
    SELECT issue_id, unnest(['views', 'votes', 'comments']) AS target_name,
           unnest([num_views, num_votes, num_comments]::DOUBLE[]) AS n, ln(n + 1) AS log_value
    FROM training
)"""

PARSED_RECORDS = rf"""
WITH {SPLIT_RECORDS},
aligned AS (
    SELECT record_id, is_well_quoted,
           if(feed = 'issues_test', f[:5] || ['', '', ''] || f[6:], f) AS f
    FROM split_records WHERE feed IN ('issues_train', 'issues_test')
)
SELECT record_id,
       CASE WHEN f[1] = 'id' THEN 'header'
            WHEN is_well_quoted AND len(f) = 11 AND regexp_full_match(f[1], ' *\d{{1,18}} *')
                AND {is_optional_decimal("f[2]")} AND {is_optional_decimal("f[3]")}
                AND len(list_filter(
                    f[6:8], lambda x: regexp_full_match(x, ' *(-?\d{{1,9}})? *'))) = 3
                AND f[10] >= '0001'
                AND strftime(try_cast(f[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[10] THEN 'ok'
            ELSE 'rejected' END AS status,
       {typed_fields_sql(SCHEMAS["issues"])}
FROM aligned"""

MERGED_ISSUES = f"""
WITH delivered AS (
    SELECT * EXCLUDE (record_id, status) FROM ({PARSED_RECORDS}) WHERE status = 'ok'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY issue_id)
)
SELECT issue_id, if(issue_id IN (SELECT issue_id FROM issues), 'replaced', 'inserted') AS outcome,
       * EXCLUDE (issue_id)
FROM delivered
UNION ALL
SELECT issue_id, 'kept', * EXCLUDE (issue_id) FROM issues ANTI JOIN delivered USING (issue_id)"""

FEATURES = f"""
WITH {FLAGGED_ISSUES_CTE},
placed AS (
    SELECT *, if(isfinite(latitude) AND isfinite(longitude), list_transform(
                  [[41.8819, -87.6278], [41.3100, -72.9236],
                   [37.8044, -122.2708], [37.5410, -77.4329]]::DOUBLE[][],
                  lambda c: sqrt((latitude - c[1]) ^ 2 + (longitude - c[2]) ^ 2)), NULL) AS gaps
    FROM marked
)
SELECT issue_id, is_test, days_before, weeks_before, hour_of_day,
       list_position(gaps, list_min(gaps)) - 1 AS city, list_min(gaps) AS city_distance,
       CASE WHEN coalesce(source_name, 'NA') = 'NA' THEN 0
            WHEN source_name = 'remote_api_created' THEN 1
            WHEN source_name = 'city_initiated' THEN 3
            WHEN source_name = 'web' THEN 4
            WHEN source_name IN ('New Map Widget', 'Map Widget') THEN 5
            WHEN source_name IN ('android', 'Mobile Site', 'iphone') THEN 6 END AS source_code,
       if(tag_type IS NULL, 0, coalesce(tag_code, 99)) AS tag_code
FROM placed LEFT JOIN tag_codes USING (tag_type)"""

TIME_FEATURES = f"""
WITH {FLAGGED_ISSUES_CTE}
SELECT issue_id, if(isodow(created_time) = 1, 1, 0) AS is_monday, hour_of_day,
       hour_of_day // 6 AS day_part, if(day_part = 0, 1, 0) AS part_0,
       if(day_part = 1, 1, 0) AS part_1, if(day_part = 2, 1, 0) AS part_2,
       if(day_part = 3, 1, 0) AS part_3, days_before, weeks_before,
       least(greatest(days_before // 50, 0), 9) AS age_bin
FROM marked"""

ONE_HOT = f"""
WITH features AS ({FEATURES}),
codes AS (
    SELECT issue_id, is_test, unnest(['city', 'source', 'tag']) AS kind,
           unnest([city, source_code, tag_code]) AS code
    FROM features
),
slots AS (
    SELECT kind, code, CAST(row_number() OVER (ORDER BY kind, code) AS INT) AS slot
    FROM codes WHERE NOT is_test AND code IS NOT NULL GROUP BY 1, 2
)
SELECT issue_id, 0 AS slot, 'days_before' AS feature_name, days_before::DOUBLE AS feature_value
FROM features WHERE days_before != 0
UNION ALL
SELECT issue_id, slot, kind || '_' || code, 1 FROM codes JOIN slots USING (kind, code)"""

VALUE_COUNTS = f"""
WITH {FLAGGED_ISSUES_CTE}
SELECT is_test, column_name, value_text, count(*) AS n_issues,
       count(*) / sum(count(*)) OVER (PARTITION BY is_test, column_name) AS issue_share
FROM (SELECT is_test,
             unnest(['source_name', 'tag_type', 'num_votes', 'num_comments', 'num_views'])
                 AS column_name,
             unnest([source_name, tag_type] || [num_votes, num_comments, num_views]::VARCHAR[])
                 AS value_text
      FROM marked)
GROUP BY 1, 2, 3"""

COUNT_SUMMARY = f"""
WITH {FLAGGED_ISSUES_CTE}
SELECT column_name, count(*) AS n_values, avg(v) AS mean_value, median(v) AS median_value,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT unnest(['num_views', 'num_votes', 'num_comments', 'days_before']) AS column_name,
             unnest([num_views, num_votes, num_comments, {_days_before("2013-04-30 23:51:37")}])
                 AS v
      FROM training)
GROUP BY 1"""

SCALED_TARGETS = f"""
WITH {FLAGGED_ISSUES_CTE}
SELECT issue_id, target_name, log_value,
       coalesce((log_value - min(log_value) OVER own)
                / nullif(max(log_value) OVER own - min(log_value) OVER own, 0), 0) AS scaled,
       n AS restored
FROM targets WINDOW own AS (PARTITION BY target_name)"""

ZERO_BASELINE = f"""
WITH {FLAGGED_ISSUES_CTE}
SELECT wanted AS target_name, (SELECT count(*) FROM training) AS n_training,
       (SELECT count(*) FROM marked WHERE is_test) AS n_test,
       (SELECT sqrt(avg(log_value ^ 2)) FROM targets t WHERE wanted IN (t.target_name, 'all'))
           AS rmsle
FROM (SELECT unnest(['views', 'votes', 'comments', 'all']) AS wanted)"""

TEXT_LENGTHS = rf"""
WITH {FLAGGED_ISSUES_CTE}
SELECT issue_id,
       len(regexp_extract_all(coalesce(summary, ''), '[^\s\v]+'))::INT AS summary_words,
       strlen(coalesce(summary, ''))::INT AS summary_bytes,
       len(regexp_extract_all(coalesce(description, ''), '[^\s\v]+'))::INT AS description_words,
       strlen(coalesce(description, ''))::INT AS description_bytes,
       {_days_before("2013-04-30 23:51:37")} AS days_before, num_votes, num_comments, num_views
FROM training"""

TFIDF = rf"""
WITH {FLAGGED_ISSUES_CTE},
counts AS (
    SELECT issue_id, is_test, term, count(*)::INT AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(concat_ws(' ', summary, description, tag_type)),
                                              '[\pL\pN_]{{2,}}')) AS term
          FROM marked)
    WHERE term NOT IN ('a', 'an', 'and', 'at', 'for', 'in', 'is', 'it', 'of', 'on', 'the', 'to')
    GROUP BY ALL
),
frequencies AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM training) AS n
    FROM counts WHERE NOT is_test GROUP BY 1
)
SELECT issue_id, term, term_count, raw / sqrt(sum(raw ^ 2) OVER (PARTITION BY issue_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * (ln((1 + n) / (1 + df)) + 1) AS raw
      FROM counts JOIN frequencies USING (term) WHERE df <= n / 2)"""

FORMULA_ERRORS = f"""
WITH {FLAGGED_ISSUES_CTE},
inputs AS (
    SELECT days_before::DOUBLE AS d, hour_of_day AS h, if(isfinite(latitude), latitude, 0) AS x,
           if(isfinite(longitude), longitude, 0) AS y, ln(num_views + 1.0) AS target,
           ln(greatest(abs(d), 1)) AS log_d
    FROM training
),
results AS (
    SELECT target, unnest([1, 2, 3, 4, 5, 6]) AS formula_no,
           unnest([log_d, if(h = 0, 0, log_d / h), if(d >= 355, log_d + ln(2), greatest(2 * d, 0)),
                   abs(sin(x) - cos(y)), 0.01 * d - exp(cos(h)),
                   sin(h) * ln(greatest(abs(y), 1))]) AS result
    FROM inputs
)
SELECT formula_no, count(*) AS n_issues, sqrt(avg((greatest(result, 0) - target) ^ 2)) AS rmsle,
       CAST(row_number() OVER (ORDER BY rmsle, formula_no) AS INT) AS formula_rank
FROM results GROUP BY 1"""
