-- uses: study_panel
SELECT
    obs_date,
    regionid,
    lag(rainfall, 1) OVER days AS rainfall_lag1,
    lag(rainfall, 2) OVER days AS rainfall_lag2,
    lag(rainfall, 3) OVER days AS rainfall_lag3,
    lag(maxtemp, 1) OVER days AS maxtemp_lag1,
    lag(maxtemp, 2) OVER days AS maxtemp_lag2,
    lag(maxtemp, 3) OVER days AS maxtemp_lag3,
    lag(outage_count, 1) OVER days AS outage_lag1,
    lag(outage_count, 2) OVER days AS outage_lag2,
    stddev_samp(rrp_x) OVER (days ROWS 2 PRECEDING) AS rrp_volatility
FROM study_panel
WINDOW days AS (PARTITION BY regionid ORDER BY obs_date)
