-- uses: extreme_weather_flags, study_panel
WITH marks AS (
    SELECT regionid, obs_date, 'heatwave' AS event_kind
    FROM extreme_weather_flags
    WHERE heatwave_flag
    UNION ALL
    SELECT regionid, obs_date, 'heavy_rain' FROM extreme_weather_flags WHERE heavy_rain_flag
),
onsets AS (
    SELECT *, unnest(range(-3, 4))::INT AS day_offset
    FROM (FROM marks EXCEPT SELECT regionid, obs_date + 1, event_kind FROM marks)
),
cells AS (
    SELECT
        regionid,
        obs_date,
        month_no,
        extreme_weather,
        unnest(['outage_count', 'total_duration_minutes', 'rrp_x', 'totaldemand']) AS measure,
        unnest([day.outage_count, day.total_duration_minutes, rrp_x, totaldemand]) AS value
    FROM extreme_weather_flags AS day
    JOIN study_panel USING (regionid, obs_date)
),
comparable AS (
    SELECT regionid, obs_date, measure, value, baseline
    FROM cells
    JOIN (
        SELECT regionid, month_no, measure, avg(value) AS baseline
        FROM cells
        WHERE NOT extreme_weather
        GROUP BY ALL
    ) USING (regionid, month_no, measure)
    WHERE value IS NOT NULL AND baseline IS NOT NULL
),
wanted AS (
    SELECT regionid, event_kind, day_offset, measure, obs_date + day_offset AS obs_date
    FROM onsets
    JOIN cells USING (regionid, obs_date)
)
SELECT
    regionid,
    event_kind,
    day_offset,
    measure,
    count(*) AS onset_count,
    count(value) AS n,
    avg(value) AS mean_value,
    avg(baseline) AS mean_baseline
FROM wanted
LEFT JOIN comparable USING (regionid, obs_date, measure)
GROUP BY ALL
