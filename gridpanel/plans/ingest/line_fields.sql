-- Every landed line split into its unquoted CSV fields; an empty field is null.
SELECT
    file_path,
    line_no,
    line_text,
    regexp_extract(file_path, '^([^/]*)/[^/]*$', 1) AS folder,
    list_transform(
        regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',((?:"[^"]*"?)*[^,]*)', 1),
        lambda field: nullif(
            if(field[1] = '"', regexp_replace(field[2:], '"("?)', '\1', 'g'), field), ''
        )
    ) AS fields
FROM landed_lines
