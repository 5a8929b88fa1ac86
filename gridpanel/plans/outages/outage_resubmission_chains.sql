-- Walks backwards from the bookings without a successor; those never reached lead into a loop.
WITH RECURSIVE links AS (
    SELECT
        outageid,
        max(resubmitoutageid) FILTER (
            resubmitoutageid <> outageid
            AND resubmitoutageid IN (SELECT outageid FROM outage_detail)
        ) AS successor
    FROM outage_detail
    GROUP BY outageid
),
reached AS (
    SELECT outageid, outageid AS final_outageid, 0::BIGINT AS hops
    FROM links
    WHERE successor IS NULL
    UNION ALL
    SELECT links.outageid, final_outageid, hops + 1
    FROM links
    JOIN reached ON links.successor = reached.outageid
)
SELECT outageid, final_outageid, hops, hops IS NULL AS loops
FROM links
LEFT JOIN reached USING (outageid)
