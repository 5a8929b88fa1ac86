-- uses: clean_outages
SELECT * REPLACE (
    nullif(equipmenttype, '') AS equipmenttype,
    nullif(equipmentid, '') AS equipmentid,
    nullif(outagestatuscode, '') AS outagestatuscode,
    nullif(submitreason, '') AS submitreason,
    nullif(reason, '') AS reason
)
FROM clean_outages
