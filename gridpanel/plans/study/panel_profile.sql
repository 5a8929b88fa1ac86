-- uses: study_panel
WITH numbers AS (
    SELECT
        (obs_date - DATE '1970-01-01')::DOUBLE AS obs_date,
        COLUMNS(* EXCLUDE (obs_date, regionid))::DOUBLE
    FROM study_panel
),
regions AS (SELECT regionid, count(*) AS times FROM study_panel GROUP BY regionid)
SELECT
    column_name,
    count(value) AS n,
    avg(value) AS mean,
    CASE WHEN column_name <> 'obs_date' THEN stddev_samp(value) END AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL BY NAME
SELECT
    'regionid' AS column_name,
    sum(times)::BIGINT AS n,
    count(*) AS distinct_count,
    first(regionid ORDER BY times DESC, regionid) AS top_value,
    max(times) AS top_count
FROM regions
