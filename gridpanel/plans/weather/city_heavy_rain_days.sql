-- uses: city_weather
SELECT
    city,
    year(obs_date)::INT AS obs_year,
    threshold_mm,
    count(*) AS day_count,
    count(*) FILTER (rainfall > threshold_mm) AS heavy_day_count,
    coalesce(sum(rainfall) FILTER (rainfall > threshold_mm), 0) AS heavy_rain_mm
FROM city_weather
JOIN (SELECT city, quantile_cont(rainfall, 0.9) AS threshold_mm FROM city_weather GROUP BY city)
    USING (city)
WHERE rainfall IS NOT NULL
GROUP BY city, obs_year, threshold_mm
