-- uses: study_panel
SELECT
    measure,
    obs_date,
    sum(coalesce(value, 0)) FILTER (regionid = 'KOR1') AS kor1,
    sum(coalesce(value, 0)) FILTER (regionid = 'NVL1') AS nvl1,
    sum(coalesce(value, 0)) FILTER (regionid = 'SO1') AS so1,
    sum(coalesce(value, 0)) FILTER (regionid = 'TEM1') AS tem1,
    sum(coalesce(value, 0)) FILTER (regionid = 'WYR1') AS wyr1
FROM study_panel
    UNPIVOT INCLUDE NULLS (value FOR measure IN (outage_count, total_duration_minutes))
GROUP BY measure, obs_date
