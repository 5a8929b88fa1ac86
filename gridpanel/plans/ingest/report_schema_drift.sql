-- uses: market_report_lines
WITH files AS (
    SELECT folder AS dataset, header, count(*) OVER (PARTITION BY folder) AS file_count
    FROM market_report_lines
    WHERE line_no = 2 AND header IS NOT NULL AND right(file_path, 4) IN ('.csv', '.CSV')
)
SELECT
    dataset,
    column_name,
    count(*) AS files_with,
    min(file_count) - count(*) AS files_without,
    min(list_position(header[5:], column_name) + 4) AS min_position,
    max(list_position(header[5:], column_name) + 4) AS max_position
FROM (SELECT *, unnest(list_distinct(header[5:])) AS column_name FROM files)
GROUP BY dataset, column_name
