-- The readings of files named after a city and a measure, with impossible dates and NaN as null.
SELECT
    file_name,
    line_no,
    regexp_extract(lower(file_name), '(?s)^(.+)_[a-z]+\.csv$', 1) AS city,
    regexp_extract(lower(file_name), '_([a-z]+)\.csv$', 1) AS measure,
    CASE WHEN obs_year BETWEEN 1 AND 9999 THEN try(make_date(obs_year, obs_month, obs_day)) END
        AS obs_date,
    if(isnan(reading), NULL, reading) AS reading
FROM weather_readings
WHERE regexp_full_match(lower(file_name), '(?s).+_(mintemp|maxtemp|rainfall)\.csv')
