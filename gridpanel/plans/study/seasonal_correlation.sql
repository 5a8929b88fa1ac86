-- uses: study_panel
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, season, COLUMNS([
        'mintemp', 'maxtemp', 'rainfall', 'outage_count', 'total_duration_minutes'
    ])::DOUBLE
    FROM (
        SELECT *, CASE WHEN month(obs_date) IN (6, 7, 8) THEN 'winter' ELSE 'summer' END AS season
        FROM study_panel
        WHERE month(obs_date) IN (12, 1, 2, 6, 7, 8)
    )
),
cells AS (
    SELECT * FROM numbered UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (season, row_no))))
    WHERE NOT isnan(value)
),
correlated AS (
    SELECT
        season, a.name AS col_a, b.name AS col_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r
    FROM cells AS a
    JOIN cells AS b USING (season, row_no)
    GROUP BY ALL
),
names AS (
    SELECT [
        'mintemp', 'maxtemp', 'rainfall', 'outage_count', 'total_duration_minutes'
    ] AS names
),
pairs AS (
    SELECT col_a, unnest(names) AS col_b FROM (SELECT unnest(names) AS col_a, names FROM names)
)
SELECT season, col_a, col_b, coalesce(n, 0) AS n, r
FROM (SELECT *, unnest(['summer', 'winter']) AS season FROM pairs)
LEFT JOIN correlated USING (season, col_a, col_b)
