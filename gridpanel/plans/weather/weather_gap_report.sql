-- uses: weather_observations
WITH gaps AS (
    SELECT
        city,
        measure,
        lag(obs_date) OVER (PARTITION BY city, measure ORDER BY obs_date) + 1 AS first_date,
        obs_date - 1 AS last_date
    FROM weather_observations
    WHERE reading IS NOT NULL AND obs_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
    QUALIFY first_date <= last_date
)
SELECT
    *,
    last_date - first_date + 1 AS day_count,
    day_count - (
        SELECT count(DISTINCT obs_date)
        FROM weather_observations AS seen
        WHERE seen.city = gaps.city AND seen.measure = gaps.measure
            AND obs_date BETWEEN first_date AND last_date
    ) AS absent_count
FROM gaps
