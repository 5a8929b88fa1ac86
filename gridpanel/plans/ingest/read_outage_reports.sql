-- Lines form one record until its quotes balance, which holds for well-formed CSV.
WITH counted AS (
    SELECT
        *,
        sum(len(line_text) - len(replace(line_text, '"', ''))) OVER (
            PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS quotes_before
    FROM landed_lines
    WHERE NOT contains(file_path, '/') AND ends_with(upper(file_path), '.CSV')
        AND contains(replace(upper(file_path), '#', '_'), 'NETWORK_OUTAGEDETAIL')
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (coalesce(quotes_before, 0) % 2 = 0)
            OVER (PARTITION BY file_path ORDER BY line_no) AS record_no
    FROM counted
),
records AS (
    SELECT file_path, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM numbered
    GROUP BY file_path, record_no
),
split AS (
    SELECT file_path, list_transform(
        regexp_extract_all(',' || regexp_replace(text, '\r$', ''), ',((?:"[^"]*"?)*[^,]*)', 1),
        lambda field: nullif(
            if(field[1] = '"', regexp_replace(field[2:], '"("?)', '\1', 'g'), field), ''
        )
    ) AS fields
    FROM records
)
SELECT
    file_path,
    try_cast(regexp_extract(fields[5], '^\s*[-+]?\d+\s*$') AS BIGINT) AS outageid,
    fields[6] AS substationid,
    fields[7] AS equipmenttype,
    fields[8] AS equipmentid,
    fields[9] AS starttime,
    fields[10] AS endtime,
    fields[11] AS submitteddate,
    fields[12] AS outagestatuscode,
    fields[13] AS submitreason,
    try_cast(regexp_extract(fields[14], '^\s*[-+]?\d+\s*$') AS BIGINT) AS resubmitoutageid,
    try_cast(regexp_extract(fields[15], '^\s*[-+]?\d+\s*$') AS INT) AS recalltimeday,
    try_cast(regexp_extract(fields[16], '^\s*[-+]?\d+\s*$') AS INT) AS recalltimenight,
    fields[17] AS lastchanged,
    fields[18] AS reason,
    try_cast(regexp_extract(fields[19], '^\s*[-+]?\d+\s*$') AS INT) AS issecondary,
    fields[20] AS actual_starttime,
    fields[21] AS actual_endtime,
    fields[22] AS companyrefcode,
    try_cast(regexp_extract(fields[23], '^\s*[-+]?\d+\s*$') AS BIGINT) AS elementid
FROM split
WHERE fields[1] = 'D'
