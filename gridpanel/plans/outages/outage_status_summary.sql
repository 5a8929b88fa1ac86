-- uses: clean_outages, outage_status_codes
WITH described AS (
    SELECT outagestatuscode, min(status_description) AS status_description
    FROM outage_status_codes
    GROUP BY outagestatuscode
)
SELECT
    year(starttime)::INT AS start_year,
    outagestatuscode,
    status_description,
    count(*) AS row_count,
    count(DISTINCT outageid) AS booking_count,
    coalesce(sum(date_diff('second', starttime, endtime)) FILTER (endtime > starttime), 0) / 60
        AS total_minutes
FROM clean_outages
LEFT JOIN described USING (outagestatuscode)
GROUP BY start_year, outagestatuscode, status_description
