-- uses: substation_region_mapping
WITH timed AS (
    SELECT
        *,
        list_transform(
            [starttime, lastchanged, actual_endtime, actual_starttime, endtime],
            lambda text: CASE
                WHEN regexp_full_match(text, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
                    AND text BETWEEN '0001' AND '2262/04/11 23:47:16'
                THEN epoch(try_strptime(text, '%Y/%m/%d %H:%M:%S'))
            END
        ) AS times
    FROM outage_detail
    JOIN substation_region_mapping USING (substationid)
),
records AS (
    SELECT
        regionid,
        replace(starttime[:7], '/', '-') AS month_label,
        (times[5] - times[1]) / 60 AS planned,
        (times[3] - times[4]) / 60 AS actual,
        (times[4] - times[1]) / 60 AS start_delay,
        (times[3] - times[5]) / 60 AS overrun,
        planned >= 0 AND actual >= 0 AS compared
    FROM timed
    WHERE times[1] BETWEEN epoch(DATE '2018-01-01') AND epoch(DATE '2024-12-31')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY outageid, substationid, equipmenttype, equipmentid, starttime
        ORDER BY times[2] DESC, times[3] DESC, times[4] DESC, times[5] DESC
    )
)
SELECT
    regionid,
    month_label,
    count(*) AS record_count,
    count(*) FILTER (compared) AS compared_count,
    coalesce(sum(planned) FILTER (compared), 0) AS planned_minutes,
    coalesce(sum(actual) FILTER (compared), 0) AS actual_minutes,
    quantile_cont(start_delay, 0.5) FILTER (compared) AS median_start_delay,
    quantile_cont(overrun, 0.5) FILTER (compared) AS median_overrun,
    quantile_cont(overrun, 0.9) FILTER (compared) AS p90_overrun
FROM records
GROUP BY ALL
