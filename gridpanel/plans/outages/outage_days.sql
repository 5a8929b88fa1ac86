-- uses: clean_outages
SELECT
    outageid,
    substationid,
    equipmentid,
    unnest(generate_series(starttime::DATE, endtime::DATE, INTERVAL 1 DAY))::DATE AS obs_date,
    (endtime::DATE - starttime::DATE + 1)::INT AS day_count,
    date_diff('second', starttime, endtime) / 60 / day_count AS duration_minutes
FROM clean_outages
WHERE endtime::DATE >= starttime::DATE
