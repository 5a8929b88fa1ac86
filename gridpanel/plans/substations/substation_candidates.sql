-- Every code beside every market station, with both names normalised. Only fit for small data.
-- uses: clean_outages
WITH stations AS (
    SELECT station_no, station_name, state_name, min(regionid) AS regionid
    FROM substation_gazetteer
    JOIN market_regions USING (state_name)
    GROUP BY ALL
),
pairs AS (
    SELECT substationid, unnest((SELECT list(stations) FROM stations), recursive := true)
    FROM (SELECT DISTINCT substationid FROM clean_outages)
)
SELECT
    *,
    regexp_replace(lower(substationid), '[^a-z0-9]', '', 'g') AS code_text,
    regexp_replace(lower(coalesce(station_name, '')), '[^a-z0-9]', '', 'g') AS name_text
FROM pairs
