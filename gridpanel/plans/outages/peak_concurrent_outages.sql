-- uses: clean_outages
WITH spans AS (
    SELECT DISTINCT substationid, outageid, starttime, endtime
    FROM clean_outages
    WHERE endtime > starttime
),
levels AS (
    SELECT substationid, instant, count(DISTINCT outageid) AS open_count
    FROM (SELECT DISTINCT substationid, starttime AS instant FROM spans)
    JOIN spans USING (substationid)
    WHERE starttime <= instant AND instant < endtime
    GROUP BY substationid, instant
)
SELECT substationid, booking_count, open_count AS peak_open, instant AS peak_at
FROM levels
JOIN (SELECT substationid, count(DISTINCT outageid) AS booking_count FROM spans GROUP BY ALL)
    USING (substationid)
QUALIFY row_number() OVER (PARTITION BY substationid ORDER BY open_count DESC, instant) = 1
