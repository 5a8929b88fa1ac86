-- uses: spot_prices
WITH intervals AS (
    SELECT
        regionid,
        settlementdate,
        avg(rrp) AS price,
        stddev_samp(avg(rrp)) OVER (PARTITION BY regionid ORDER BY settlementdate ROWS 2 PRECEDING)
            AS deviation
    FROM spot_prices
    GROUP BY regionid, settlementdate
)
SELECT
    regionid,
    settlementdate,
    price AS rrp,
    CASE WHEN deviation < 1e-6 THEN 0 ELSE deviation END AS rrp_volatility
FROM intervals
