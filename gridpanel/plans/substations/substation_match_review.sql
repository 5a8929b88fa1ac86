-- uses: clean_outages, substation_rankings
SELECT substationid, candidate_rank, station_no, station_name, regionid, match_score, outage_rows
FROM substation_rankings
JOIN (SELECT substationid, count(*) AS outage_rows FROM clean_outages GROUP BY substationid)
    USING (substationid)
WHERE candidate_rank <= 3
QUALIFY max(match_score) OVER (PARTITION BY substationid) < 80
