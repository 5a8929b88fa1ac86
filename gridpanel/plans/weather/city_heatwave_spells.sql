-- uses: city_weather
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date) AS place FROM city_weather
),
hot AS (
    SELECT *, place - row_number() OVER (PARTITION BY city ORDER BY obs_date) AS spell
    FROM placed
    WHERE maxtemp > 35
)
SELECT
    city,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    count(*) AS day_count,
    max(maxtemp) AS peak_maxtemp
FROM hot
GROUP BY city, spell
HAVING count(*) >= 3
