-- uses: study_panel, panel_lag_features
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS([
        'rainfall_lag1', 'rainfall_lag2', 'rainfall_lag3', 'maxtemp_lag1', 'maxtemp_lag2',
        'maxtemp_lag3', 'outage_count', 'total_duration_minutes'
    ])::DOUBLE
    FROM study_panel
    JOIN panel_lag_features USING (obs_date, regionid)
),
cells AS (
    SELECT * FROM numbered UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    WHERE NOT isnan(value)
),
correlated AS (
    SELECT
        a.name AS col_a, b.name AS col_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r
    FROM cells AS a
    JOIN cells AS b USING (row_no)
    GROUP BY ALL
),
names AS (
    SELECT [
        'rainfall_lag1', 'rainfall_lag2', 'rainfall_lag3', 'maxtemp_lag1', 'maxtemp_lag2',
        'maxtemp_lag3', 'outage_count', 'total_duration_minutes'
    ] AS names
),
pairs AS (
    SELECT col_a, unnest(names) AS col_b FROM (SELECT unnest(names) AS col_a, names FROM names)
)
SELECT col_a, col_b, coalesce(n, 0) AS n, r
FROM pairs
LEFT JOIN correlated USING (col_a, col_b)
