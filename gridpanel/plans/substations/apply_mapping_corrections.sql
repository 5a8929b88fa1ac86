-- uses: outage_days, substation_region_mapping
WITH by_hand AS (
    SELECT substationid, min(regionid) AS regionid
    FROM checked_substations
    JOIN substation_gazetteer USING (station_no)
    JOIN market_regions USING (state_name)
    GROUP BY substationid
),
located AS (
    SELECT
        obs_date,
        duration_minutes,
        matched.regionid AS old_region,
        coalesce(by_hand.regionid, matched.regionid) AS new_region
    FROM outage_days
    JOIN substation_region_mapping AS matched USING (substationid)
    LEFT JOIN by_hand USING (substationid)
)
SELECT
    obs_date,
    regionid,
    nullif(count(*) FILTER (regionid = old_region), 0) AS count_before,
    fsum(duration_minutes ORDER BY duration_minutes) FILTER (regionid = old_region)
        AS minutes_before,
    nullif(count(*) FILTER (regionid = new_region), 0) AS count_after,
    fsum(duration_minutes ORDER BY duration_minutes) FILTER (regionid = new_region)
        AS minutes_after,
    count(*) FILTER (regionid != old_region) AS moved_in,
    count(*) FILTER (regionid != new_region) AS moved_out
FROM (SELECT *, unnest(list_distinct([old_region, new_region])) AS regionid FROM located)
GROUP BY obs_date, regionid
