-- uses: clean_outages, substation_region_mapping
SELECT clean_outages.* EXCLUDE (outageid), matched_station_name, regionid
FROM clean_outages
LEFT JOIN substation_region_mapping USING (substationid)
