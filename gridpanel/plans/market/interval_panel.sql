-- uses: clean_outages, substation_region_mapping, weather_daily
WITH records AS (
    SELECT regionid, settlementdate, rrp FROM dispatch_price
    UNION ALL BY NAME
    SELECT regionid, settlementdate, totaldemand, availablegeneration FROM region_summary
),
intervals AS (
    SELECT
        regionid,
        settlementdate,
        avg(nullif(rrp, 'nan')) AS rrp,
        avg(nullif(totaldemand, 'nan')) AS totaldemand,
        avg(nullif(availablegeneration, 'nan')) AS availablegeneration
    FROM records
    WHERE regionid IS NOT NULL AND year(settlementdate) BETWEEN 2018 AND 2024
    GROUP BY ALL
),
outages AS (SELECT * FROM clean_outages JOIN substation_region_mapping USING (substationid))
SELECT
    intervals.*,
    mintemp,
    maxtemp,
    rainfall,
    count(DISTINCT outageid) AS open_bookings,
    count(DISTINCT substationid) AS open_substations
FROM intervals
LEFT JOIN weather_daily
    ON weather_daily.regionid = intervals.regionid AND obs_date = settlementdate::DATE
LEFT JOIN outages
    ON outages.regionid = intervals.regionid
    AND settlementdate > starttime AND settlementdate <= endtime
GROUP BY ALL
