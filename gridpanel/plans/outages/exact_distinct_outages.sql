-- The true counts that approx_distinct_outages estimates.
-- uses: clean_outages
SELECT
    period_label,
    count(*) AS row_count,
    count(DISTINCT outageid) AS booking_count,
    count(DISTINCT (substationid, equipmenttype, equipmentid)) AS equipment_count
FROM (
    SELECT
        *,
        unnest([strftime(starttime, '%Y-%m'), strftime(starttime, '%Y'), 'all']) AS period_label
    FROM clean_outages
)
GROUP BY period_label
