-- uses: interval_panel
WITH pairs AS (
    SELECT
        a.regionid AS region_a,
        b.regionid AS region_b,
        year(settlementdate)::INT AS obs_year,
        a.rrp AS rrp_a,
        b.rrp AS rrp_b,
        round(abs(a.rrp - b.rrp), 6) AS gap,
        a.open_bookings + b.open_bookings AS outage_load
    FROM interval_panel AS a
    JOIN interval_panel AS b USING (settlementdate)
    WHERE a.regionid < b.regionid AND gap IS NOT NULL
)
SELECT
    region_a,
    region_b,
    obs_year,
    count(*) AS n,
    avg(rrp_a) AS mean_rrp_a,
    avg(rrp_b) AS mean_rrp_b,
    avg(gap) AS mean_gap,
    quantile_cont(gap, 0.5) AS median_gap,
    quantile_cont(gap, 0.9) AS p90_gap,
    if(min(gap) < max(gap) AND min(outage_load) < max(outage_load), corr(gap, outage_load), NULL)
        AS r_outages
FROM pairs
GROUP BY region_a, region_b, obs_year
