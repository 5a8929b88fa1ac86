-- uses: study_panel, panel_lag_features
WITH lagged AS (
    SELECT
        regionid, rrp_x, unnest([1, 2]) AS lag_rows, unnest([outage_lag1, outage_lag2]) AS earlier
    FROM study_panel
    JOIN panel_lag_features USING (obs_date, regionid)
)
SELECT
    regionid,
    lag_rows,
    count(earlier) AS n,
    CASE WHEN min(earlier) < max(earlier) AND min(rrp_x) < max(rrp_x)
        THEN corr(earlier, rrp_x) END AS r
FROM (SELECT DISTINCT regionid, lag_rows FROM lagged)
LEFT JOIN (SELECT * FROM lagged WHERE earlier + rrp_x IS NOT NULL) USING (regionid, lag_rows)
GROUP BY regionid, lag_rows
