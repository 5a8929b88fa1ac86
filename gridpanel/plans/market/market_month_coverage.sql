WITH records AS (
    SELECT 'dispatch_price' AS table_name, regionid, settlementdate, rrp AS value
    FROM dispatch_price
    UNION ALL
    SELECT 'trading_price', regionid, settlementdate, rrp FROM trading_price
    UNION ALL
    SELECT 'region_summary', regionid, settlementdate, totaldemand FROM region_summary
),
expected AS (
    SELECT
        *,
        unnest(generate_series(DATE '2018-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS first_day
    FROM (
        SELECT regionid, unnest(['dispatch_price', 'trading_price', 'region_summary']) AS table_name
        FROM market_regions
    )
)
SELECT
    table_name,
    regionid,
    strftime(first_day, '%Y-%m') AS month_label,
    count(settlementdate) AS row_count,
    count(DISTINCT settlementdate) AS interval_count,
    count(DISTINCT settlementdate::DATE) AS day_count,
    count(settlementdate) - count(if(isnan(value), NULL, value)) AS missing_count
FROM expected
LEFT JOIN (SELECT *, date_trunc('month', settlementdate) AS first_day FROM records)
    USING (table_name, regionid, first_day)
GROUP BY table_name, regionid, first_day
