-- uses: spot_prices
WITH dispatch AS (
    SELECT
        regionid,
        time_bucket(INTERVAL 30 MINUTE, settlementdate - INTERVAL 1 MICROSECOND) AS half_hour,
        avg(rrp) AS dispatch_rrp
    FROM spot_prices
    GROUP BY ALL
),
trading AS (
    SELECT
        regionid,
        time_bucket(INTERVAL 30 MINUTE, settlementdate - INTERVAL 1 MICROSECOND) AS half_hour,
        avg(rrp) AS trading_rrp
    FROM trading_price
    WHERE regionid IS NOT NULL AND settlementdate IS NOT NULL AND NOT isnan(rrp)
    GROUP BY ALL
)
SELECT
    regionid,
    half_hour + INTERVAL 30 MINUTE AS half_hour_end,
    dispatch_rrp,
    trading_rrp,
    CASE
        WHEN trading_rrp IS NULL THEN 'dispatch_only'
        WHEN dispatch_rrp IS NULL THEN 'trading_only'
        WHEN round(abs(dispatch_rrp - trading_rrp), 6) <= 0.01 THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM dispatch
FULL JOIN trading USING (regionid, half_hour)
