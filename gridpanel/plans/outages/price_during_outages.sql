-- uses: clean_outages, substation_region_mapping, spot_prices
WITH spans AS (
    SELECT DISTINCT outageid, regionid, starttime, endtime
    FROM clean_outages
    LEFT JOIN substation_region_mapping USING (substationid)
    WHERE endtime > starttime
)
SELECT spans.*, count(rrp) AS price_count, avg(rrp) AS mean_rrp
FROM spans
LEFT JOIN spot_prices
    ON spot_prices.regionid = spans.regionid
    AND settlementdate > starttime AND settlementdate <= endtime
GROUP BY ALL
