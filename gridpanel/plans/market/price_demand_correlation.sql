-- uses: spot_prices
WITH prices AS (SELECT regionid, settlementdate, avg(rrp) AS price FROM spot_prices GROUP BY ALL),
demands AS (
    SELECT regionid, settlementdate, avg(totaldemand) AS demand
    FROM region_summary
    WHERE NOT isnan(totaldemand)
    GROUP BY ALL
)
SELECT
    regionid,
    CASE
        WHEN month(settlementdate) IN (12, 1, 2) THEN 'summer'
        WHEN month(settlementdate) IN (6, 7, 8) THEN 'winter'
        ELSE 'other'
    END AS season,
    count(*) AS n,
    avg(price) AS mean_rrp,
    avg(demand) AS mean_demand,
    CASE WHEN min(price) < max(price) AND min(demand) < max(demand)
        THEN corr(price, demand) END AS r
FROM prices
JOIN demands USING (regionid, settlementdate)
WHERE settlementdate::DATE BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
GROUP BY regionid, season
