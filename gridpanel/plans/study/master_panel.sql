-- uses: weather_daily, outages_daily
WITH records AS (
    SELECT
        settlementdate,
        regionid,
        COLUMNS('^((?:(?:raise|lower)(?:60?sec|5min|reg))?r[ro]p)$') AS "\1_x",
        COLUMNS('pre_ap_.*[^1]_price')
    FROM dispatch_price
    UNION ALL BY NAME
    SELECT
        settlementdate,
        regionid,
        COLUMNS('^((?:(?:raise|lower)(?:60?sec|5min|reg))?r[ro]p)$') AS "\1_y"
    FROM trading_price
    UNION ALL BY NAME
    SELECT * EXCLUDE (runno, intervention, lastchanged) FROM region_summary
),
market_days AS (
    SELECT
        settlementdate::DATE AS obs_date,
        regionid,
        avg(if(
            isnan(COLUMNS(* EXCLUDE (settlementdate, regionid))),
            NULL,
            COLUMNS(* EXCLUDE (settlementdate, regionid))
        ))
    FROM records
    WHERE settlementdate IS NOT NULL AND regionid IS NOT NULL
    GROUP BY obs_date, regionid
)
SELECT *
FROM (SELECT * EXCLUDE (city) FROM weather_daily WHERE regionid IS NOT NULL)
FULL JOIN outages_daily USING (obs_date, regionid)
FULL JOIN market_days USING (obs_date, regionid)
