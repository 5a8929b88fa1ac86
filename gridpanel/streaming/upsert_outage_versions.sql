SELECT
    outageid, substationid, equipmenttype, equipmentid, starttime, endtime, outagestatuscode,
    CASE WHEN regexp_full_match(stamp, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d') AND stamp >= '0001'
        THEN try_strptime(stamp, '%Y/%m/%d %H:%M:%S') END AS lastchanged
FROM (SELECT * RENAME (lastchanged AS stamp) FROM outage_detail)
QUALIFY row_number() OVER (
    PARTITION BY outageid, substationid, equipmenttype, equipmentid, starttime
    ORDER BY lastchanged DESC NULLS LAST, outagestatuscode DESC NULLS LAST, endtime DESC NULLS LAST
) = 1
