-- uses: outage_days, substation_region_mapping
SELECT
    obs_date,
    regionid,
    count(*) AS outage_count,
    fsum(duration_minutes ORDER BY duration_minutes) AS total_duration_minutes
FROM outage_days
JOIN substation_region_mapping USING (substationid)
GROUP BY obs_date, regionid
