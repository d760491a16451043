"""DuckDB reference queries that the tests use to verify the loan jobs."""

from foldwise.sources.schemas import LOAN_FEATURE_COLUMNS
from foldwise.sources.sql import DECIMAL_PATTERN

COLUMN_TYPES = rf"""
WITH records AS (
    SELECT *, list_transform(string_split(record_text, ','), lambda x: trim(x, ' ')) AS f
    FROM csv_records WHERE feed = 'loans'
),
heading AS (SELECT * FROM records ORDER BY record_id LIMIT 1),
cells AS (
    SELECT generate_subscripts(f, 1) AS column_no, unnest(f) AS cell FROM records
    WHERE record_text != (SELECT record_text FROM heading) AND len(f) = (SELECT len(f) FROM heading)
)
SELECT column_no::INT AS column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(v, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '{DECIMAL_PATTERN}')) IS NOT FALSE THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_present, count(cell) - count(v) AS n_missing,
       if(inferred_type = 'string', NULL, min(try_cast(v AS DOUBLE))) AS min_value,
       if(inferred_type = 'string', NULL, max(try_cast(v AS DOUBLE))) AS max_value
FROM (SELECT generate_subscripts(f, 1) AS column_no, unnest(f) AS column_name FROM heading)
LEFT JOIN (SELECT *, if(cell IN ('', 'NA'), NULL, cell) AS v FROM cells) USING (column_no)
GROUP BY 1, 2"""

SCALED_MEASURES = f"""
WITH cells AS (
    SELECT loan_id, isfinite(loss) AS is_training, unnest({list(LOAN_FEATURE_COLUMNS)}) AS feature_name,
           unnest([{", ".join(LOAN_FEATURE_COLUMNS)}]) AS raw, if(isfinite(raw), raw, NULL) AS x
    FROM loans
),
filled_cells AS (
    SELECT *, coalesce(x, favg(x) FILTER (is_training) OVER (PARTITION BY feature_name), 0)
                  AS filled
    FROM cells
),
shapes AS (
    SELECT feature_name, favg(filled) AS mean, stddev_pop(filled) AS deviation,
           min(filled) AS low, max(filled) AS high
    FROM filled_cells WHERE is_training GROUP BY 1 HAVING count(DISTINCT x) > 1
)
SELECT loan_id, feature_name, filled, coalesce((x - mean) / deviation, 0) AS standardised,
       coalesce((filled - low) / (high - low), 0) AS ranged
FROM filled_cells LEFT JOIN shapes USING (feature_name)"""
