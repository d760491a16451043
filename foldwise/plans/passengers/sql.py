"""DuckDB reference queries that give the expected results for the passenger job tests."""

from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.sql import SPLIT_RECORDS, is_optional_decimal, typed_fields_sql

ENCODED_PASSENGERS_CTE = r"""
coded AS (
    SELECT * REPLACE (if(survived IN (0, 1), survived, NULL) AS survived,
                      if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare),
           CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 5 WHEN 'S' THEN 10 END AS port_code,
           ascii(list_min(regexp_extract_all(cabin, '[A-G]'))) - ascii('A') AS deck_code,
           nullif(regexp_replace(split_part(full_name, ',', 1), '^[\s\v]+|[\s\v]+$', '', 'g'), '')
               AS surname
    FROM passengers
),
training AS (SELECT * FROM coded WHERE survived IS NOT NULL)"""

PARSED_RECORDS = rf"""
WITH {SPLIT_RECORDS},
aligned AS (
    SELECT record_id, is_well_quoted, feed = 'passengers_test' AS is_test,
           if(is_test, f[:1] || [''] || f[2:], f) AS f
    FROM split_records WHERE feed IN ('passengers_train', 'passengers_test')
)
SELECT record_id,
       CASE WHEN f[1] = 'PassengerId' THEN 'header'
            WHEN is_well_quoted AND len(f) = 12 AND regexp_full_match(f[1], ' *\d{{1,18}} *')
                AND (is_test OR trim(f[2], ' ') IN ('0', '1'))
                AND regexp_full_match(f[3] || ',' || f[7] || ',' || f[8],
                                      ' *\d{{1,9}} *(, *\d{{1,9}} *){{2}}')
                AND {is_optional_decimal("f[6]")} AND {is_optional_decimal("f[10]")} THEN 'ok'
            ELSE 'rejected' END AS status,
       is_test, {typed_fields_sql(SCHEMAS["passengers"])}
FROM aligned"""

NAME_FIELDS = rf"""
WITH {ENCODED_PASSENGERS_CTE}
SELECT passenger_id,
       CASE WHEN regexp_matches(full_name, ', (Miss|Ms|Dona)\.') THEN 1
            WHEN contains(full_name, ', Mrs.') THEN 2
            WHEN contains(full_name, ', Mr.') THEN 3
            WHEN contains(full_name, ', Master') THEN 4
            WHEN contains(full_name, ', Rev') THEN 5
            WHEN contains(full_name, ', Dr.') THEN 6
            WHEN regexp_matches(full_name, ', (Major|Col)\.') THEN 7
            WHEN regexp_matches(full_name, '(, Mme|Lady|Sir|Mlle|the Countess)\.') THEN -1
            WHEN regexp_matches(full_name, '(, Don|Capt|Jonkheer)\.') THEN -2 END AS title_code,
       CASE WHEN contains(full_name, ', Mrs.') THEN 3 WHEN contains(full_name, ', Ms.') THEN 2
            WHEN contains(full_name, ', Mr.') THEN 1 ELSE 4 END AS short_title,
       (title_code = 1) IS TRUE AS is_miss, (title_code = 2) IS TRUE AS is_mrs,
       (title_code = 3) IS TRUE AS is_mr, (title_code >= 4) IS TRUE AS is_other, surname,
       nullif(regexp_replace(split_part(split_part(full_name, ',', 2), '.', 2),
                             '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS given_name
FROM coded"""

CATEGORY_CODES = f"""
WITH {ENCODED_PASSENGERS_CTE}
SELECT passenger_id, if(sex = 'male', 1, 0) AS sex_code, port_code,
       CASE embarked WHEN 'C' THEN 0 WHEN 'S' THEN 1 WHEN 'Q' THEN 2 END AS port_index,
       CAST(sibsp AS BIGINT) + parch AS family_size, deck_code,
       CAST(len(list_filter([10, 30, 50, 100], lambda edge: edge <= fare)) AS INT) AS fare_bin
FROM coded"""

GLOBAL_IMPUTATION = f"""
WITH {ENCODED_PASSENGERS_CTE}
SELECT passenger_id, coalesce(age, (SELECT median(age) FROM training)) AS age_filled,
       coalesce(port_code, (SELECT CAST(round_even(avg(port_code), 0) AS INT) FROM training))
           AS port_filled,
       coalesce(port_code, (SELECT port_code FROM training WHERE port_code IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS port_by_mode
FROM coded"""

CLASS_IMPUTATION = f"""
WITH {ENCODED_PASSENGERS_CTE},
fares AS (SELECT pclass, avg(fare) AS mean, median(fare) AS middle FROM training GROUP BY 1),
decks AS (
    SELECT pclass, deck_code AS commonest FROM training WHERE deck_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pclass ORDER BY count(*) DESC, deck_code) = 1
)
SELECT passenger_id, coalesce(fare, mean) AS fare_filled, coalesce(fare, middle) AS fare_by_median,
       coalesce(deck_code, commonest) AS deck_filled
FROM coded LEFT JOIN fares USING (pclass) LEFT JOIN decks USING (pclass)"""

SURVIVAL_RATES = f"""
WITH {ENCODED_PASSENGERS_CTE},
valued AS (
    SELECT *, coalesce(survived, mean) AS v
    FROM (SELECT *, avg(survived) OVER () AS mean FROM coded)
)
SELECT passenger_id, if(surname IS NULL, mean, avg(v) OVER kin) AS surname_rate,
       if(surname IS NULL OR count(*) OVER kin = 1, mean,
          (sum(v) OVER kin - v) / (count(*) OVER kin - 1)) AS others_rate,
       avg(coalesce(survived, 0.5)) OVER (PARTITION BY deck_code) AS deck_rate
FROM valued WINDOW kin AS (PARTITION BY surname)"""

OUT_OF_FOLD_RATES = f"""
WITH {ENCODED_PASSENGERS_CTE},
folded AS (
    SELECT *, if(survived IS NULL, NULL, CAST(ntile(10) OVER (
                  PARTITION BY survived IS NULL ORDER BY passenger_id) - 1 AS INT)) AS fold
    FROM coded
),
with_priors AS (
    SELECT *, (SELECT avg(o.survived) FROM folded o WHERE o.fold IS DISTINCT FROM p.fold) AS "prior"
    FROM folded p
)
SELECT p.passenger_id, p.fold, p."prior",
       avg(coalesce(if(o.fold IS DISTINCT FROM p.fold, o.survived, NULL), p."prior"))
           AS surname_rate
FROM with_priors p LEFT JOIN folded o USING (surname) GROUP BY ALL"""

MAP_ENTRIES = f"""
WITH {ENCODED_PASSENGERS_CTE}
SELECT * FROM (
    SELECT passenger_id, survived IS NOT NULL AS is_training,
           unnest(['age', 'fare', 'parch', 'pclass', 'sibsp', 'embarked=' || nullif(embarked, ''),
                   'sex=' || nullif(sex, ''), 'ticket=' || nullif(ticket, '')]) AS feature_name,
           unnest([age, fare, parch, pclass, sibsp, 1, 1, 1]) AS feature_value
    FROM coded)
WHERE feature_name IS NOT NULL AND feature_value != 0"""

MAP_VECTORS = f"""
WITH entries AS ({MAP_ENTRIES})
SELECT passenger_id, feature_name, slot, feature_value
FROM entries JOIN (
    SELECT feature_name, row_number() OVER (ORDER BY feature_name) - 1 AS slot
    FROM entries WHERE is_training GROUP BY 1) USING (feature_name)"""
