-- uses: clean_outages, substation_region_mapping
SELECT
    regionid,
    count(DISTINCT substationid) AS code_count,
    count(DISTINCT substationid) FILTER (match_score < 80) AS weak_code_count,
    count(*) AS row_count,
    count(*) FILTER (match_score < 80) AS weak_row_count,
    weak_row_count / row_count AS weak_row_share
FROM clean_outages
JOIN substation_region_mapping USING (substationid)
GROUP BY regionid
