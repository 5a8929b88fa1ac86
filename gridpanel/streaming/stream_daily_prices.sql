SELECT
    settlementdate::DATE AS obs_date,
    regionid,
    count(*) AS row_count,
    avg(if(isnan(rrp), NULL, rrp)) AS mean_rrp,
    min(if(isnan(rrp), NULL, rrp)) AS min_rrp,
    max(if(isnan(rrp), NULL, rrp)) AS max_rrp
FROM dispatch_price
WHERE settlementdate IS NOT NULL AND regionid IS NOT NULL
GROUP BY obs_date, regionid
