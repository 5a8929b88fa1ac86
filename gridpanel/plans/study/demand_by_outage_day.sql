-- uses: study_panel
WITH measured AS (
    SELECT coalesce(outage_count > 0, false) AS outage_day, totaldemand AS value FROM study_panel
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
    WINDOW cohort AS (PARTITION BY outage_day)
)
SELECT
    outage_day,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    count(*) AS n,
    q1,
    median,
    q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM boxed
GROUP BY outage_day, q1, median, q3
