-- The lines of the market folders, each beside its file's header and with its keys parsed.
-- uses: line_fields
SELECT
    line.*,
    header.fields AS header,
    line.fields[1] IS NOT DISTINCT FROM 'D' AS is_data,
    line.fields[list_position(header.fields[5:], 'REGIONID') + 4] AS regionid,
    line.fields[list_position(header.fields[5:], 'SETTLEMENTDATE') + 4] AS stamp,
    CASE WHEN regexp_full_match(stamp, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d') AND stamp >= '0001'
        THEN try_strptime(stamp, '%Y/%m/%d %H:%M:%S') END AS settlementdate
FROM line_fields AS line
LEFT JOIN (SELECT * FROM line_fields WHERE line_no = 2 AND fields[1] = 'I') AS header
    ON header.file_path = line.file_path
WHERE line.folder IN ('DISPATCHPRICE', 'TRADINGPRICE', 'DISPATCHREGIONSUM')
