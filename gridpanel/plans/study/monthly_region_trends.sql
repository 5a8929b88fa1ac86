-- uses: study_panel
SELECT
    strftime(obs_date, '%Y-%m') AS month_label,
    regionid,
    coalesce(sum(outage_count), 0)::BIGINT AS outage_count,
    avg(rrp_x) AS mean_rrp,
    avg(totaldemand) AS mean_demand
FROM study_panel
GROUP BY month_label, regionid
