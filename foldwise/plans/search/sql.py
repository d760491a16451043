"""DuckDB reference queries that give the expected results for the search job tests."""

PARSED_LINES = r"""
split_lines AS (
    SELECT line_no, string_split(regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g'), chr(9)) AS f,
           list_transform(f, lambda x: regexp_full_match(x, '\d{1,18}')) AS is_number
    FROM search_log
),
kinds AS (
    SELECT line_no, f, list_transform(f, lambda x: try_cast(x AS BIGINT)) AS n,
           CASE WHEN f[2] = 'M' AND is_number[1] AND is_number[3] AND is_number[4] THEN 'session'
                WHEN (is_number[1] AND is_number[2] AND is_number[4] AND is_number[5]) IS NOT TRUE
                    THEN 'rejected'
                WHEN f[3] = 'C' THEN 'click'
                WHEN f[3] IN ('Q', 'T') AND len(f) >= 6 AND len(list_filter(
                    f[7:], lambda x: NOT regexp_full_match(x, '\d{1,18},\d{1,18}'))) = 0 THEN 'page'
                ELSE 'rejected' END AS kind
    FROM split_lines
),
lines AS (
    SELECT line_no, kind,
           CASE kind WHEN 'session' THEN f[2] WHEN 'rejected' THEN NULL ELSE f[3] END
               AS record_type,
           CASE WHEN kind != 'rejected' THEN n[1] END AS session_id,
           CASE WHEN kind = 'session' THEN n[3] END AS day_no,
           CASE WHEN kind = 'session' THEN n[4] END AS user_id,
           CASE WHEN kind IN ('page', 'click') THEN n[2] END AS time_passed,
           CASE WHEN kind IN ('page', 'click') THEN n[4] END AS serp_id,
           CASE WHEN kind = 'page' THEN n[5] END AS query_id,
           CASE WHEN kind = 'page' THEN f[6] END AS terms,
           CASE WHEN kind = 'page' THEN list_transform(f[7:], lambda x: {
               'url_id': try_cast(split_part(x, ',', 1) AS BIGINT),
               'domain_id': try_cast(split_part(x, ',', 2) AS BIGINT)}) END AS results,
           CASE WHEN kind = 'click' THEN n[5] END AS url_id
    FROM kinds
),
first_lines AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY kind, session_id, serp_id ORDER BY line_no) = 1
),
logged_pages AS (
    SELECT p.* EXCLUDE (day_no, user_id, url_id), s.day_no, s.user_id
    FROM first_lines p JOIN first_lines s USING (session_id)
    WHERE p.kind = 'page' AND s.kind = 'session'
),
logged_clicks AS (SELECT session_id, serp_id, url_id FROM lines WHERE kind = 'click')"""

STORED_PAGES = """
stored_pages AS (
    SELECT * FROM (SELECT DISTINCT * FROM search_pages)
    JOIN (SELECT DISTINCT * FROM search_sessions) USING (session_id)
)"""


def measures(pages_table: str, clicks_table: str) -> str:
    """Build the ``facts``, ``entropies`` and ``user_clicks`` CTEs from page and click tables."""
    return f"""
facts AS (
    SELECT p.user_id, p.query_id, c.url_id,
           list_filter(p.results, lambda r: r.url_id = c.url_id)[1].domain_id AS domain_id
    FROM {pages_table} p LEFT JOIN {clicks_table} c USING (session_id, serp_id)
),
queries AS (
    SELECT query_id, count(*) AS n_rows, count(url_id) AS n_clicks
    FROM facts WHERE query_id IS NOT NULL GROUP BY ALL
),
urls AS (SELECT query_id, url_id, count(*) AS c FROM facts WHERE url_id IS NOT NULL GROUP BY ALL),
entropies AS (
    SELECT query_id, n_rows, n_clicks,
           coalesce(sum(c * (c / n_rows) * log2(n_rows / c)), 0) AS entropy,
           coalesce(sum(c / n_clicks * log2(n_clicks / c)), 0) AS shannon_entropy
    FROM queries LEFT JOIN urls USING (query_id) GROUP BY ALL
),
user_clicks AS (SELECT user_id, query_id, url_id, count(*) AS clicks FROM facts GROUP BY ALL)"""


def entries(pages_table: str, record_type: str = "T") -> str:
    """Build the ``entries`` CTE, with one row per result on pages of the given record type."""
    return f"""
entries AS (
    SELECT session_id, serp_id, user_id, query_id,
           CAST(generate_subscripts(results, 1) AS INT) AS shown_rank,
           unnest(results, recursive := true)
    FROM {pages_table} WHERE record_type = '{record_type}'
)"""


def _new_rank_sql(clicks_col: str, partition_by: str = "session_id, serp_id") -> str:
    return f"""CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {clicks_col} DESC,
        CASE WHEN {clicks_col} > 0 THEN -shown_rank ELSE shown_rank END) AS INT) AS new_rank"""


HISTORY_CTES = f"{STORED_PAGES}, {measures('stored_pages', 'search_clicks')}"

GATED_ENTRIES = f"""
SELECT session_id, serp_id, shown_rank, url_id, {_new_rank_sql("lift")}
FROM (SELECT *, CASE WHEN round(entropy, 9) > 1 THEN coalesce(clicks, 0) ELSE 0 END AS lift
      FROM entries LEFT JOIN entropies USING (query_id)
      LEFT JOIN user_clicks USING (user_id, query_id, url_id))"""

LOG_LINES = f"""
WITH {PARSED_LINES}
SELECT * EXCLUDE (results, url_id), list_transform(results, lambda r: r.url_id) AS url_ids,
       list_transform(results, lambda r: r.domain_id) AS domain_ids, url_id
FROM lines"""

GATED_RANKING = f"WITH {HISTORY_CTES}, {entries('stored_pages')} {GATED_ENTRIES}"

LOG_RANKING = f"""
WITH {PARSED_LINES}, {measures("logged_pages", "logged_clicks")}, {entries("logged_pages")}
{GATED_ENTRIES}"""

MERGED_CLICK_COUNTS = f"""
WITH {STORED_PAGES}, {PARSED_LINES}
SELECT user_id, query_id, url_id, count(*) FILTER (NOT is_new) AS history_clicks,
       count(*) FILTER (is_new) AS new_clicks, count(*) AS total_clicks
FROM (SELECT user_id, query_id, url_id, false AS is_new
      FROM stored_pages JOIN search_clicks USING (session_id, serp_id)
      UNION ALL
      SELECT user_id, query_id, url_id, true
      FROM logged_pages JOIN logged_clicks USING (session_id, serp_id))
WHERE user_id IS NOT NULL AND query_id IS NOT NULL AND url_id IS NOT NULL GROUP BY ALL"""

FACT_TABLE = """
SELECT session_id, day_no, user_id, e.* EXCLUDE (session_id)
FROM (SELECT session_id, serp_id, record_type, query_id, p.time_passed AS query_time,
             c.serp_id IS NOT NULL AS clicked, c.time_passed AS click_time, c.url_id,
             list_filter(results, lambda r: r.url_id = c.url_id)[1].domain_id AS domain_id
      FROM (SELECT DISTINCT * FROM search_pages) p
      FULL JOIN search_clicks c USING (session_id, serp_id)) e
JOIN (SELECT DISTINCT * FROM search_sessions) USING (session_id)"""

COUNT_TABLES = f"""
WITH {HISTORY_CTES}, known AS (SELECT * FROM facts WHERE query_id IS NOT NULL)
SELECT count_level, user_id, query_id, url_id, domain_id, count(*) AS n_rows
FROM (SELECT 'query' AS count_level, query_id FROM known
      UNION ALL BY NAME
      SELECT 'query_url' AS count_level, query_id, url_id FROM known WHERE url_id IS NOT NULL
      UNION ALL BY NAME
      SELECT 'user_query' AS count_level, user_id, query_id FROM known WHERE user_id IS NOT NULL
      UNION ALL BY NAME
      SELECT 'user_query_url' AS count_level, user_id, query_id, url_id
      FROM known WHERE user_id IS NOT NULL AND url_id IS NOT NULL
      UNION ALL BY NAME
      SELECT 'user_query_domain' AS count_level, user_id, query_id, domain_id
      FROM known WHERE user_id IS NOT NULL AND domain_id IS NOT NULL)
GROUP BY ALL"""

CLICKED_URL_LISTS = f"""
WITH {HISTORY_CTES}
SELECT query_id, coalesce(list(url_id ORDER BY url_id) FILTER (c > 0), []) AS url_ids,
       coalesce(list(c ORDER BY url_id) FILTER (c > 0), []) AS repeats, n_clicks
FROM queries LEFT JOIN urls USING (query_id) GROUP BY ALL"""

CLICK_ENTROPY = (
    f"WITH {HISTORY_CTES} SELECT *, round(entropy, 9) > 1 AS personalise FROM entropies"
)

PERSONAL_SCORES = f"""
WITH {HISTORY_CTES}, {entries("stored_pages")}
SELECT session_id, serp_id, shown_rank, e.url_id, e.domain_id,
       count(*) FILTER (f.url_id = e.url_id) / (count(*) + 0.5) AS url_score,
       count(*) FILTER (f.domain_id = e.domain_id) / (count(*) + 0.5) AS domain_score
FROM entries e LEFT JOIN facts f USING (user_id, query_id) GROUP BY ALL"""

DOMAIN_RANKING = f"""
WITH {HISTORY_CTES}, {entries("stored_pages")}
SELECT *, {_new_rank_sql("domain_clicks")}
FROM (SELECT session_id, serp_id, shown_rank, e.url_id, domain_id, count(f.url_id) AS domain_clicks
      FROM entries e LEFT JOIN facts f USING (user_id, query_id, domain_id) GROUP BY ALL)"""

BACKTEST = f"""
WITH {STORED_PAGES},
earlier AS (FROM stored_pages WHERE day_no <= (SELECT max(day_no) - 3 FROM search_sessions)),
recent AS (FROM stored_pages WHERE day_no > (SELECT max(day_no) - 3 FROM search_sessions)),
{measures("earlier", "search_clicks")}, {entries("recent", "Q")},
thresholds AS (SELECT unnest([0, 0.5, 1, 2, 4]::DOUBLE[]) AS threshold),
ranked AS (
    SELECT *, {_new_rank_sql("lift", "threshold, session_id, serp_id")}
    FROM (SELECT *, if(round(entropy, 9) > threshold, coalesce(clicks, 0), 0) AS lift
          FROM (SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold
                FROM entries)
          LEFT JOIN entropies USING (query_id)
          LEFT JOIN user_clicks USING (user_id, query_id, url_id))
),
first_entries AS (
    SELECT * FROM ranked
    QUALIFY shown_rank = min(shown_rank) OVER (PARTITION BY session_id, serp_id, url_id)
)
SELECT threshold, (SELECT count(*) FROM recent WHERE record_type = 'Q') AS n_pages,
       (SELECT count(DISTINCT (r.session_id, r.serp_id)) FROM ranked r
        WHERE r.threshold = thresholds.threshold AND r.new_rank != r.shown_rank) AS n_reordered,
       count(new_rank) AS n_clicks, avg(shown_rank) AS mean_shown_rank,
       avg(new_rank) AS mean_new_rank
FROM thresholds LEFT JOIN (
    SELECT * FROM first_entries JOIN search_clicks USING (session_id, serp_id, url_id)
) USING (threshold)
GROUP BY threshold"""

TOP_URLS = f"""
WITH {HISTORY_CTES}
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY c DESC, url_id) AS INT) AS url_rank,
       url_id, c AS n_clicks, c / queries.n_clicks AS click_share
FROM urls JOIN queries USING (query_id) QUALIFY url_rank <= 10"""
