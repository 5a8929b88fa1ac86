-- uses: clean_outages
WITH measured AS (
    SELECT substationid, date_diff('second', starttime, endtime)::DOUBLE AS value
    FROM clean_outages
    WHERE endtime > starttime
),
boxed AS (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER cohort AS q1,
        quantile_cont(value, 0.5) OVER cohort AS median,
        quantile_cont(value, 0.75) OVER cohort AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured
    WHERE value IS NOT NULL
    WINDOW cohort AS (PARTITION BY substationid)
)
SELECT
    substationid,
    count(*) AS n,
    q1 / 60 AS q1,
    median / 60 AS median,
    q3 / 60 AS q3,
    min(value) FILTER (inside) / 60 AS whisker_low,
    max(value) FILTER (inside) / 60 AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM boxed
GROUP BY substationid, q1, median, q3
