WITH datasets AS (
    SELECT unnest([
        'DISPATCHPRICE', 'DISPATCHREGIONSUM', 'TRADINGPRICE',
        'PREDISPATCHPRICE', 'PREDISPATCHPRICESENSITIVITIE', 'PREDISPATCHREGIONSUM'
    ]) AS dataset
),
wanted AS (
    SELECT
        dataset,
        'PUBLIC_DVD_' || dataset || CASE WHEN dataset LIKE 'PRE%' THEN '_D_' ELSE '_' END AS stem,
        unnest(generate_series(DATE '2018-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS first_day
    FROM datasets
)
SELECT dataset, strftime(first_day, '%Y-%m') AS month_label
FROM wanted
ANTI JOIN report_archives
    ON ends_with(archive_name, '.zip')
    AND starts_with(archive_name, stem || strftime(first_day, '%Y%m010000'))
