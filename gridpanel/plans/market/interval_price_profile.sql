WITH measures AS (
    SELECT if(isnan(COLUMNS(*)), NULL, COLUMNS(*))
    FROM (
        SELECT * EXCLUDE (settlementdate, regionid, runno, intervention, lastchanged)
        FROM dispatch_price
    )
)
SELECT
    column_name,
    count(value) AS n,
    count(*) - count(value) AS missing_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
