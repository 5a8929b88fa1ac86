-- uses: substation_rankings
SELECT substationid, station_name AS matched_station_name, state_name, regionid, match_score
FROM substation_rankings
WHERE candidate_rank = 1
