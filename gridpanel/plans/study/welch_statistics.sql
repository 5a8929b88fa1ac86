-- All of extreme_weather_ttest but its p-value, for which DuckDB has no function.
-- uses: extreme_weather_flags
WITH cohorts AS (
    SELECT measure, extreme_weather, count(*) AS n, avg(value) AS mean, var_samp(value) / n AS error
    FROM extreme_weather_flags UNPIVOT (value FOR measure IN (outage_count, total_duration_minutes))
    GROUP BY measure, extreme_weather
)
SELECT
    measure,
    coalesce(a.n, 0) AS n_normal,
    coalesce(b.n, 0) AS n_extreme,
    a.mean AS mean_normal,
    b.mean AS mean_extreme,
    (a.mean - b.mean) / sqrt(nullif(a.error + b.error, 0)) AS t_statistic,
    nullif(a.error + b.error, 0) ** 2 / (a.error ** 2 / (a.n - 1) + b.error ** 2 / (b.n - 1))
        AS degrees_of_freedom
FROM (SELECT unnest(['outage_count', 'total_duration_minutes']) AS measure)
LEFT JOIN (SELECT * FROM cohorts WHERE NOT extreme_weather) AS a USING (measure)
LEFT JOIN (SELECT * FROM cohorts WHERE extreme_weather) AS b USING (measure)
