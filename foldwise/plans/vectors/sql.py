"""DuckDB reference queries that the tests use to verify the vector jobs."""

from foldwise.sources.sql import DECIMAL_PATTERN

VECTORS = """
vectors AS (
    SELECT vector_id, if(class_label IN (0, 1), class_label, NULL) AS class_label, features
    FROM dense_vectors
    WHERE len(features) = 40 AND len(list_filter(features, lambda x: isfinite(x))) = 40
),
training AS (SELECT * FROM vectors WHERE class_label IS NOT NULL),
cells AS (
    SELECT vector_id, class_label, generate_subscripts(features, 1)::INT AS feature_no,
           unnest(features) AS x
    FROM vectors
)"""

PARSED_RECORDS = f"""
WITH split_records AS (
    SELECT *, feed = 'vectors_train' AS has_label,
           list_transform(string_split(record_text, ','), lambda x: trim(x, ' ')) AS f,
           if(has_label, f[2:], f) AS numbers,
           len(numbers) = 40 AND (NOT has_label OR f[1] IN ('0', '1')) AND len(list_filter(
               numbers,
               lambda x: regexp_full_match(x, '{DECIMAL_PATTERN}') AND isfinite(try_cast(x AS DOUBLE))
           )) = 40 AS is_ok
    FROM csv_records WHERE feed IN ('vectors_train', 'vectors_test')
)
SELECT record_id, feed, row_number() OVER (PARTITION BY feed ORDER BY record_id) AS row_no,
       if(is_ok, 'ok', 'rejected') AS status,
       if(is_ok AND has_label, try_cast(f[1] AS INT), NULL) AS class_label,
       if(is_ok, try_cast(numbers AS DOUBLE[]), NULL) AS features
FROM split_records"""

UNIT_VECTORS = f"""
WITH {VECTORS}
SELECT vector_id, feature_no, sqrt(sum(x * x) OVER (PARTITION BY vector_id)) AS vector_length,
       if(vector_length = 0, 0, x / vector_length) AS scaled
FROM cells"""

FOLDS = f"""
WITH {VECTORS}
SELECT vector_id, class_label, (ntile(10) OVER (ORDER BY vector_id) - 1)::INT AS plain_fold,
       (ntile(5) OVER (PARTITION BY class_label ORDER BY vector_id) - 1)::INT AS stratified_fold
FROM training"""

NAIVE_BAYES = f"""
WITH {VECTORS},
shapes AS (
    SELECT class_label AS candidate, feature_no, count(*) AS n, avg(x) AS mean,
           var_pop(x) + 1e-9 AS spread
    FROM cells WHERE class_label IS NOT NULL GROUP BY ALL
),
weights AS (
    SELECT vector_id, class_label, candidate,
           ln(max(n)) - sum((x - mean) ^ 2 / spread + ln(spread)) / 2 AS log_weight,
           exp(log_weight - max(log_weight) OVER (PARTITION BY vector_id)) AS weight
    FROM cells JOIN shapes USING (feature_no) GROUP BY 1, 2, 3
)
SELECT vector_id, class_label IS NULL AS is_test, sum(candidate * weight) / sum(weight) AS p1,
       if(round(p1, 9) > 0.5, 1, 0) AS prediction
FROM weights GROUP BY 1, 2"""
