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
    avg(numbers['LOWERREGROP']) AS lowerregrop,
    avg(numbers['PRE_AP_ENERGY_PRICE']) AS pre_ap_energy_price,
    avg(numbers['PRE_AP_RAISE6_PRICE']) AS pre_ap_raise6_price,
    avg(numbers['PRE_AP_RAISE60_PRICE']) AS pre_ap_raise60_price,
    avg(numbers['PRE_AP_RAISE5MIN_PRICE']) AS pre_ap_raise5min_price,
    avg(numbers['PRE_AP_RAISEREG_PRICE']) AS pre_ap_raisereg_price,
    avg(numbers['PRE_AP_LOWER6_PRICE']) AS pre_ap_lower6_price,
    avg(numbers['PRE_AP_LOWER60_PRICE']) AS pre_ap_lower60_price,
    avg(numbers['PRE_AP_LOWER5MIN_PRICE']) AS pre_ap_lower5min_price,
    avg(numbers['PRE_AP_LOWERREG_PRICE']) AS pre_ap_lowerreg_price,
    avg(numbers['CUMUL_PRE_AP_ENERGY_PRICE']) AS cumul_pre_ap_energy_price,
    avg(numbers['CUMUL_PRE_AP_RAISE6_PRICE']) AS cumul_pre_ap_raise6_price,
    avg(numbers['CUMUL_PRE_AP_RAISE60_PRICE']) AS cumul_pre_ap_raise60_price,
    avg(numbers['CUMUL_PRE_AP_RAISE5MIN_PRICE']) AS cumul_pre_ap_raise5min_price,
    avg(numbers['CUMUL_PRE_AP_RAISEREG_PRICE']) AS cumul_pre_ap_raisereg_price,
    avg(numbers['CUMUL_PRE_AP_LOWER6_PRICE']) AS cumul_pre_ap_lower6_price,
    avg(numbers['CUMUL_PRE_AP_LOWER60_PRICE']) AS cumul_pre_ap_lower60_price,
    avg(numbers['CUMUL_PRE_AP_LOWER5MIN_PRICE']) AS cumul_pre_ap_lower5min_price,
    avg(numbers['CUMUL_PRE_AP_LOWERREG_PRICE']) AS cumul_pre_ap_lowerreg_price
FROM market_report_records
WHERE folder = 'DISPATCHPRICE' AND settlementdate IS NOT NULL AND regionid IS NOT NULL
GROUP BY obs_date, regionid
