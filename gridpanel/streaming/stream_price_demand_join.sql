SELECT DISTINCT
    settlementdate,
    regionid,
    runno,
    intervention,
    if(isnan(rrp), NULL, rrp) AS rrp,
    if(isnan(totaldemand), NULL, totaldemand) AS totaldemand,
    if(isnan(availablegeneration), NULL, availablegeneration) AS availablegeneration
FROM dispatch_price AS price
JOIN region_summary AS demand USING (settlementdate, regionid, runno, intervention)
WHERE demand.lastchanged
    BETWEEN price.lastchanged - INTERVAL 1 HOUR AND price.lastchanged + INTERVAL 1 HOUR
