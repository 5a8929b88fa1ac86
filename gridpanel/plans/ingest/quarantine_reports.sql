-- uses: market_report_lines
SELECT
    file_path,
    folder AS dataset,
    CASE
        WHEN right(file_path, 4) NOT IN ('.csv', '.CSV') THEN 'not_csv'
        WHEN count(header) = 0 THEN 'no_header'
        WHEN NOT list_has_all(min(header)[5:], ['SETTLEMENTDATE', 'REGIONID']) THEN 'missing_key'
        WHEN bool_or(is_data AND len(fields) > len(header)) THEN 'long_record'
        WHEN folder = 'TRADINGPRICE'
            AND bool_or(is_data AND stamp IS NOT NULL AND settlementdate IS NULL) THEN 'bad_time'
        ELSE 'accepted'
    END AS verdict,
    count(*) FILTER (is_data) AS record_count,
    CASE WHEN verdict = 'accepted'
        THEN count(*) FILTER (is_data AND (settlementdate IS NULL OR regionid IS NULL))
    END AS keyless_count,
    arg_max(fields, line_no) IS NOT DISTINCT FROM ['C', 'END OF REPORT', count(*)::VARCHAR]
        AS footer_ok
FROM market_report_lines
GROUP BY file_path, folder
