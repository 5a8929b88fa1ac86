-- Each sound city's three measures by date, with gaps filled by row position.
-- uses: weather_observations
WITH latest AS (
    SELECT *
    FROM weather_observations
    WHERE obs_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
        AND city NOT IN (SELECT city FROM weather_observations WHERE obs_date IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY city, measure, obs_date ORDER BY file_name DESC, line_no DESC
    ) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY city, measure ORDER BY obs_date) AS place
    FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY city, obs_date) = 3)
),
known AS (SELECT * FROM placed WHERE reading IS NOT NULL),
filled AS (
    SELECT
        p.city,
        p.obs_date,
        p.measure,
        coalesce(
            p.reading,
            round(
                a.reading + (b.reading - a.reading) * (p.place - a.place) / (b.place - a.place), 9
            ),
            a.reading
        ) AS reading
    FROM placed AS p
    ASOF LEFT JOIN known AS a ON a.city = p.city AND a.measure = p.measure AND p.place > a.place
    ASOF LEFT JOIN known AS b ON b.city = p.city AND b.measure = p.measure AND p.place < b.place
)
SELECT
    city,
    obs_date,
    max(reading) FILTER (measure = 'mintemp') AS mintemp,
    max(reading) FILTER (measure = 'maxtemp') AS maxtemp,
    max(reading) FILTER (measure = 'rainfall') AS rainfall
FROM filled
GROUP BY city, obs_date
