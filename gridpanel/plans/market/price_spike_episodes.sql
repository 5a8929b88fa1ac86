-- uses: spot_prices
WITH intervals AS (
    SELECT
        regionid,
        settlementdate,
        max(rrp) AS price,
        quantile_cont(max(rrp), 0.9) OVER (PARTITION BY regionid) AS threshold
    FROM spot_prices
    GROUP BY regionid, settlementdate
),
high AS (
    SELECT *, lag(settlementdate) OVER (PARTITION BY regionid ORDER BY settlementdate) AS previous
    FROM intervals
    WHERE price > threshold
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (settlementdate > previous + INTERVAL 5 MINUTE)
            OVER (PARTITION BY regionid ORDER BY settlementdate) AS episode
    FROM high
)
SELECT
    regionid,
    min(settlementdate) AS first_interval,
    max(settlementdate) AS last_interval,
    count(*) AS interval_count,
    max(price) AS peak_rrp,
    threshold
FROM numbered
GROUP BY regionid, threshold, episode
