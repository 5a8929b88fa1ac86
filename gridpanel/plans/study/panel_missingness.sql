-- uses: study_panel
SELECT
    column_name,
    regionid,
    strftime(obs_date, '%Y-%m') AS month_label,
    count(*) AS row_count,
    count(*) - count(value) AS missing_count,
    missing_count / row_count AS missing_share
FROM study_panel
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (obs_date, regionid))))
GROUP BY column_name, regionid, month_label
