-- uses: market_report_records
SELECT
    file_path,
    line_no,
    settlementdate,
    regionid,
    numbers['RRP'] AS rrp,
    numbers['ROP'] AS rop,
    numbers['RAISE6SECRRP'] AS raise6secrrp,
    numbers['RAISE6SECROP'] AS raise6secrop,
    numbers['RAISE60SECRRP'] AS raise60secrrp,
    numbers['RAISE60SECROP'] AS raise60secrop,
    numbers['RAISE5MINRRP'] AS raise5minrrp,
    numbers['RAISE5MINROP'] AS raise5minrop,
    numbers['RAISEREGRRP'] AS raiseregrrp,
    numbers['RAISEREGROP'] AS raiseregrop,
    numbers['LOWER6SECRRP'] AS lower6secrrp,
    numbers['LOWER6SECROP'] AS lower6secrop,
    numbers['LOWER60SECRRP'] AS lower60secrrp,
    numbers['LOWER60SECROP'] AS lower60secrop,
    numbers['LOWER5MINRRP'] AS lower5minrrp,
    numbers['LOWER5MINROP'] AS lower5minrop,
    numbers['LOWERREGRRP'] AS lowerregrrp,
    numbers['LOWERREGROP'] AS lowerregrop,
    numbers['PRE_AP_ENERGY_PRICE'] AS pre_ap_energy_price,
    numbers['PRE_AP_RAISE6_PRICE'] AS pre_ap_raise6_price,
    numbers['PRE_AP_RAISE60_PRICE'] AS pre_ap_raise60_price,
    numbers['PRE_AP_RAISE5MIN_PRICE'] AS pre_ap_raise5min_price,
    numbers['PRE_AP_RAISEREG_PRICE'] AS pre_ap_raisereg_price,
    numbers['PRE_AP_LOWER6_PRICE'] AS pre_ap_lower6_price,
    numbers['PRE_AP_LOWER60_PRICE'] AS pre_ap_lower60_price,
    numbers['PRE_AP_LOWER5MIN_PRICE'] AS pre_ap_lower5min_price,
    numbers['PRE_AP_LOWERREG_PRICE'] AS pre_ap_lowerreg_price,
    numbers['CUMUL_PRE_AP_ENERGY_PRICE'] AS cumul_pre_ap_energy_price,
    numbers['CUMUL_PRE_AP_RAISE6_PRICE'] AS cumul_pre_ap_raise6_price,
    numbers['CUMUL_PRE_AP_RAISE60_PRICE'] AS cumul_pre_ap_raise60_price,
    numbers['CUMUL_PRE_AP_RAISE5MIN_PRICE'] AS cumul_pre_ap_raise5min_price,
    numbers['CUMUL_PRE_AP_RAISEREG_PRICE'] AS cumul_pre_ap_raisereg_price,
    numbers['CUMUL_PRE_AP_LOWER6_PRICE'] AS cumul_pre_ap_lower6_price,
    numbers['CUMUL_PRE_AP_LOWER60_PRICE'] AS cumul_pre_ap_lower60_price,
    numbers['CUMUL_PRE_AP_LOWER5MIN_PRICE'] AS cumul_pre_ap_lower5min_price,
    numbers['CUMUL_PRE_AP_LOWERREG_PRICE'] AS cumul_pre_ap_lowerreg_price,
    numbers['RAISE1SECRRP'] AS raise1secrrp,
    numbers['RAISE1SECROP'] AS raise1secrop,
    numbers['PRE_AP_RAISE1_PRICE'] AS pre_ap_raise1_price,
    numbers['CUMUL_PRE_AP_RAISE1_PRICE'] AS cumul_pre_ap_raise1_price,
    numbers['CUMUL_PRE_AP_LOWER1_PRICE'] AS cumul_pre_ap_lower1_price
FROM market_report_records
WHERE folder = 'DISPATCHPRICE'
