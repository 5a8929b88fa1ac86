-- uses: clean_outages, substation_region_mapping, weather_daily
WITH bookings AS (
    SELECT substationid, starttime::DATE AS obs_date, count(DISTINCT outageid) AS booking_count
    FROM clean_outages
    GROUP BY ALL
),
days AS (
    SELECT *, coalesce(booking_count, 0) AS starts
    FROM substation_region_mapping
    LEFT JOIN (SELECT * FROM weather_daily WHERE rainfall + maxtemp IS NOT NULL) USING (regionid)
    LEFT JOIN bookings USING (substationid, obs_date)
)
SELECT
    substationid,
    regionid,
    count(obs_date) AS day_count,
    sum(starts)::BIGINT AS start_count,
    CASE WHEN min(starts) < max(starts) AND min(rainfall) < max(rainfall)
        THEN corr(starts, rainfall) END AS r_rainfall,
    CASE WHEN min(starts) < max(starts) AND min(maxtemp) < max(maxtemp)
        THEN corr(starts, maxtemp) END AS r_maxtemp
FROM days
GROUP BY substationid, regionid
