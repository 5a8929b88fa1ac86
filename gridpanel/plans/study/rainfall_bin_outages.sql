-- uses: study_panel, rainfall_bands
SELECT
    bin_no,
    rainfall_bin,
    count(rainfall) AS day_count,
    count(outage_count) AS outage_day_count,
    avg(outage_count) AS mean_outage_count
FROM rainfall_bands
LEFT JOIN study_panel ON rainfall >= low AND rainfall < high
GROUP BY bin_no, rainfall_bin
