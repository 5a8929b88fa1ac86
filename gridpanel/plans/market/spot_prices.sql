-- The dispatch records whose region, time and spot price are all known.
SELECT regionid, settlementdate, rrp
FROM dispatch_price
WHERE regionid IS NOT NULL AND settlementdate IS NOT NULL AND NOT isnan(rrp)
