SELECT
    settlementdate::DATE AS obs_date,
    regionid,
    count(*) AS row_count,
    avg(if(isnan(totaldemand), NULL, totaldemand)) AS totaldemand,
    avg(if(isnan(availablegeneration), NULL, availablegeneration)) AS availablegeneration
FROM region_summary
WHERE settlementdate IS NOT NULL AND regionid IS NOT NULL
GROUP BY obs_date, regionid
