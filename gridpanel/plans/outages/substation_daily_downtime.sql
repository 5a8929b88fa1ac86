-- uses: clean_outages
WITH days AS (
    SELECT *, unnest(generate_series(starttime::DATE, endtime::DATE, INTERVAL 1 DAY)) AS midnight
    FROM clean_outages
    WHERE endtime > starttime
),
changes AS (
    SELECT substationid, midnight, greatest(starttime, midnight) AS instant, 1 AS change FROM days
    UNION ALL
    SELECT substationid, midnight, least(endtime, midnight + INTERVAL 1 DAY), -1 FROM days
),
levels AS (
    SELECT
        substationid,
        midnight::DATE AS obs_date,
        sum(sum(change)) OVER in_day AS open_count,
        date_diff('second', instant, lead(instant) OVER in_day) AS seconds
    FROM changes
    GROUP BY substationid, midnight, instant
    WINDOW in_day AS (PARTITION BY substationid, midnight ORDER BY instant)
)
SELECT substationid, obs_date, sum(seconds) / 60 AS down_minutes
FROM levels
WHERE open_count > 0
GROUP BY substationid, obs_date
