-- uses: city_weather
SELECT city, obs_date, regionid, mintemp, maxtemp, rainfall
FROM city_weather
LEFT JOIN (SELECT city, min(regionid) AS regionid FROM market_regions GROUP BY city) USING (city)
