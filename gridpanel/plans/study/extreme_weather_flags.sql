-- uses: study_panel, rainfall_bands
SELECT
    obs_date,
    regionid,
    maxtemp,
    rainfall,
    outage_count,
    total_duration_minutes,
    month(obs_date)::INT AS month_no,
    strftime(obs_date, '%Y-%m') AS month_label,
    rainfall_bin,
    coalesce(outage_count > 0, false) AS outage_day,
    coalesce(maxtemp > 35 AND lag(maxtemp) OVER days > 35 AND lag(maxtemp, 2) OVER days > 35, false)
        AS heatwave_flag,
    coalesce(rainfall > quantile_cont(rainfall, 0.9) OVER (PARTITION BY regionid), false)
        AS heavy_rain_flag,
    heatwave_flag OR heavy_rain_flag AS extreme_weather
FROM study_panel
LEFT JOIN rainfall_bands ON rainfall >= low AND rainfall < high
WINDOW days AS (PARTITION BY regionid ORDER BY obs_date)
