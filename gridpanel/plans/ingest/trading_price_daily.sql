-- uses: market_report_records
SELECT
    settlementdate::DATE AS obs_date,
    regionid,
    avg(numbers['RRP']) AS rrp,
    avg(numbers['ROP']) AS rop,
    avg(numbers['RAISE6SECRRP']) AS raise6secrrp,
    avg(numbers['RAISE6SECROP']) AS raise6secrop,
    avg(numbers['RAISE60SECRRP']) AS raise60secrrp,
    avg(numbers['RAISE60SECROP']) AS raise60secrop,
    avg(numbers['RAISE5MINRRP']) AS raise5minrrp,
    avg(numbers['RAISE5MINROP']) AS raise5minrop,
    avg(numbers['RAISEREGRRP']) AS raiseregrrp,
    avg(numbers['RAISEREGROP']) AS raiseregrop,
    avg(numbers['LOWER6SECRRP']) AS lower6secrrp,
    avg(numbers['LOWER6SECROP']) AS lower6secrop,
    avg(numbers['LOWER60SECRRP']) AS lower60secrrp,
    avg(numbers['LOWER60SECROP']) AS lower60secrop,
    avg(numbers['LOWER5MINRRP']) AS lower5minrrp,
    avg(numbers['LOWER5MINROP']) AS lower5minrop,
    avg(numbers['LOWERREGRRP']) AS lowerregrrp,
    avg(numbers['LOWERREGROP']) AS lowerregrop
FROM market_report_records
WHERE folder = 'TRADINGPRICE' AND settlementdate IS NOT NULL AND regionid IS NOT NULL
GROUP BY obs_date, regionid
