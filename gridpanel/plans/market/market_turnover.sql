WITH prices AS (
    UNPIVOT (
        SELECT
            regionid,
            settlementdate,
            rrp AS energy,
            COLUMNS('^((?:raise|lower)(?:60?sec|5min|reg))rrp$') AS "\1"
        FROM dispatch_price
    ) ON COLUMNS(* EXCLUDE (regionid, settlementdate)) INTO NAME product VALUE amount
),
quantities AS (
    UNPIVOT (
        SELECT
            regionid,
            settlementdate,
            totaldemand AS energy,
            COLUMNS('^(.+)localdispatch$') AS "\1"
        FROM region_summary
    ) ON COLUMNS(* EXCLUDE (regionid, settlementdate)) INTO NAME product VALUE amount
),
interval_prices AS (
    SELECT regionid, settlementdate, product, avg(amount) AS price
    FROM prices WHERE NOT isnan(amount) GROUP BY ALL
),
interval_quantities AS (
    SELECT regionid, settlementdate, product, avg(amount) AS quantity
    FROM quantities WHERE NOT isnan(amount) GROUP BY ALL
)
SELECT
    regionid,
    strftime(settlementdate, '%Y-%m') AS month_label,
    product,
    count(*) AS interval_count,
    fsum(quantity / 12) AS volume_mwh,
    fsum(price * quantity / 12) AS turnover,
    avg(price) AS mean_price,
    if(volume_mwh > 0, turnover / volume_mwh, NULL) AS weighted_price
FROM interval_prices
JOIN interval_quantities USING (regionid, settlementdate, product)
GROUP BY regionid, month_label, product
