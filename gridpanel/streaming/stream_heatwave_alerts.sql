-- uses: weather_observations
SELECT city, obs_date
FROM weather_observations
WHERE measure = 'maxtemp' AND reading > 35 AND obs_date IS NOT NULL
GROUP BY city, obs_date
QUALIFY lag(obs_date, 2) OVER (PARTITION BY city ORDER BY obs_date) = obs_date - 2
