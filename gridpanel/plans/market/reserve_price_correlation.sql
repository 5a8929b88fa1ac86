WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, regionid, COLUMNS([
        'rrp', 'raise6secrrp', 'raise60secrrp', 'raise5minrrp', 'raiseregrrp', 'lower6secrrp',
        'lower60secrrp', 'lower5minrrp', 'lowerregrrp'
    ])::DOUBLE
    FROM dispatch_price
    WHERE regionid IS NOT NULL
),
cells AS (
    SELECT * FROM numbered UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (regionid, row_no))))
    WHERE NOT isnan(value)
),
correlated AS (
    SELECT
        regionid, a.name AS col_a, b.name AS col_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r
    FROM cells AS a
    JOIN cells AS b USING (regionid, row_no)
    GROUP BY ALL
),
names AS (
    SELECT [
        'rrp', 'raise6secrrp', 'raise60secrrp', 'raise5minrrp', 'raiseregrrp', 'lower6secrrp',
        'lower60secrrp', 'lower5minrrp', 'lowerregrrp'
    ] AS names
),
pairs AS (
    SELECT col_a, unnest(names) AS col_b FROM (SELECT unnest(names) AS col_a, names FROM names)
)
SELECT regionid, col_a, col_b, coalesce(n, 0) AS n, r
FROM (SELECT *, unnest((SELECT list(DISTINCT regionid) FROM numbered)) AS regionid FROM pairs)
LEFT JOIN correlated USING (regionid, col_a, col_b)
