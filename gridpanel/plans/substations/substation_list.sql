-- uses: clean_outages
SELECT substationid, row_number() OVER (ORDER BY substationid) AS list_no
FROM clean_outages
GROUP BY substationid
