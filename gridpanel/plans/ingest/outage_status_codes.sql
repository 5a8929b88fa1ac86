-- uses: line_fields
SELECT
    line.fields[list_position(header.fields[5:], 'OUTAGESTATUSCODE') + 4] AS outagestatuscode,
    line.fields[list_position(header.fields[5:], 'DESCRIPTION') + 4] AS status_description
FROM line_fields AS line
LEFT JOIN (SELECT * FROM line_fields WHERE line_no = 2 AND fields[1] = 'I') AS header
    USING (file_path)
WHERE line.fields[1] = 'D' AND NOT contains(file_path, '/') AND ends_with(upper(file_path), '.CSV')
    AND contains(replace(upper(file_path), '#', '_'), 'NETWORK_OUTAGESTATUSCODE')
