WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(starttime, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(starttime, '%Y/%m/%d %H:%M:%S') END AS starttime,
        CASE WHEN regexp_full_match(endtime, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            AND endtime BETWEEN '0001' AND '2262/04/11 23:47:16'
            THEN try_strptime(endtime, '%Y/%m/%d %H:%M:%S') END AS endtime
    )
    FROM outage_detail
)
SELECT
    outageid, substationid, equipmenttype, equipmentid, starttime, endtime, outagestatuscode,
    submitreason, reason, issecondary, elementid
FROM parsed
WHERE starttime BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2024-12-31'
    AND regexp_matches(substationid, '[^\t-\r\x85\p{Z}]')
