-- uses: clean_outages
WITH RECURSIVE codes AS (
    SELECT DISTINCT substationid, regexp_replace(lower(substationid), '[^a-z0-9]', '', 'g') AS text
    FROM clean_outages
),
links AS (
    SELECT a.substationid AS one, b.substationid AS other
    FROM codes AS a
    JOIN codes AS b
        ON (a.text = b.text AND a.text <> '')
        OR (least(len(a.text), len(b.text)) >= 5 AND levenshtein(a.text, b.text) = 1)
),
reached AS (
    SELECT substationid, substationid AS member FROM codes
    UNION
    SELECT substationid, other FROM reached JOIN links ON one = member
)
SELECT substationid, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY substationid
