-- The data records of the accepted files, with their numbers in a map by column name.
-- uses: market_report_lines, quarantine_reports
SELECT
    folder,
    file_path,
    line_no,
    settlementdate,
    regionid,
    map_from_entries(list_filter(
        list_transform(
            list_distinct(header[5:]),
            lambda name: {
                'key': name,
                'value': try_cast(fields[list_position(header[5:], name) + 4] AS DOUBLE)
            }
        ),
        lambda entry: isfinite(entry.value)
    )) AS numbers
FROM market_report_lines
WHERE is_data
    AND file_path IN (SELECT file_path FROM quarantine_reports WHERE verdict = 'accepted')
