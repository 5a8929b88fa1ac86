-- uses: substation_candidates
SELECT
    substationid,
    station_no,
    station_name AS matched_station_name,
    regionid,
    CASE WHEN longer = 0 THEN 0
        ELSE round_even(100 * (longer - levenshtein(code_text, name_text)) / longer, 0)
    END::INT AS match_score
FROM (SELECT *, greatest(len(code_text), len(name_text)) AS longer FROM substation_candidates)
QUALIFY row_number() OVER (PARTITION BY substationid ORDER BY match_score DESC, station_no) = 1
