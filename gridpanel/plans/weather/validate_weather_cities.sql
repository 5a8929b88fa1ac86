-- uses: weather_observations
SELECT
    city,
    CASE
        WHEN count(DISTINCT measure) < 3 THEN 'missing_measure'
        WHEN count(obs_date) < count(*) THEN 'bad_date'
        ELSE 'accepted'
    END AS verdict,
    count(DISTINCT measure)::INT AS measure_count,
    count(*) AS row_count,
    count(*) - count(obs_date) AS bad_date_count,
    count(*) - count(reading) AS missing_count,
    count(obs_date) - count(DISTINCT measure || obs_date) AS repeated_count
FROM weather_observations
GROUP BY city
