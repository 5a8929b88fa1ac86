-- uses: line_fields
WITH labelled AS (
    SELECT
        *,
        split_part(file_path, '/', 2) AS file_name,
        regexp_extract(
            lower(file_name), '(?s)^(.+)_(mintemp|maxtemp|rainfall)\.csv$', ['city', 'measure']
        ) AS label
    FROM line_fields
    WHERE folder = 'weather'
),
picked AS (
    SELECT
        line.file_name,
        line.line_no,
        line.label.city AS city,
        line.label.measure AS measure,
        CASE WHEN measure = 'rainfall' THEN 'rainfall' ELSE 'temperature' END AS word,
        try_cast(line.fields[list_position(header.fields, 'Year')] AS INT) AS y,
        try_cast(line.fields[list_position(header.fields, 'Month')] AS INT) AS m,
        try_cast(line.fields[list_position(header.fields, 'Day')] AS INT) AS d,
        list_position(list_transform(header.fields, lambda h: contains(lower(h), word)), true)
            AS reading_at,
        try_cast(line.fields[reading_at] AS DOUBLE) AS number
    FROM labelled AS line
    LEFT JOIN (SELECT * FROM labelled WHERE line_no = 1) AS header USING (file_path)
    WHERE line.label.city <> '' AND line.line_no > 1 AND line.line_text NOT IN ('', chr(13))
)
SELECT
    file_name,
    line_no,
    city,
    measure,
    CASE WHEN y BETWEEN 1 AND 9999 THEN try(make_date(y, m, d)) END AS obs_date,
    CASE WHEN isfinite(number) THEN number END AS reading
FROM picked
