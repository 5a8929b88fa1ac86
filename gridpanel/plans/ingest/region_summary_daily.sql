-- uses: market_report_records
SELECT
    settlementdate::DATE AS obs_date,
    regionid,
    avg(numbers['TOTALDEMAND']) AS totaldemand,
    avg(numbers['AVAILABLEGENERATION']) AS availablegeneration,
    avg(numbers['DEMANDFORECAST']) AS demandforecast,
    avg(numbers['DISPATCHABLEGENERATION']) AS dispatchablegeneration,
    avg(numbers['DISPATCHABLELOAD']) AS dispatchableload,
    avg(numbers['INITIALSUPPLY']) AS initialsupply,
    avg(numbers['CLEAREDSUPPLY']) AS clearedsupply,
    avg(numbers['DEMAND_AND_NONSCHEDGEN']) AS demand_and_nonschedgen,
    avg(numbers['TOTALINTERMITTENTGENERATION']) AS totalintermittentgeneration,
    avg(numbers['AGGREGATEDISPATCHERROR']) AS aggregatedispatcherror,
    avg(numbers['RAISE6SECLOCALDISPATCH']) AS raise6seclocaldispatch,
    avg(numbers['RAISE6SECACTUALAVAILABILITY']) AS raise6secactualavailability,
    avg(numbers['RAISE60SECLOCALDISPATCH']) AS raise60seclocaldispatch,
    avg(numbers['RAISE60SECACTUALAVAILABILITY']) AS raise60secactualavailability,
    avg(numbers['RAISE5MINLOCALDISPATCH']) AS raise5minlocaldispatch,
    avg(numbers['RAISE5MINACTUALAVAILABILITY']) AS raise5minactualavailability,
    avg(numbers['RAISEREGLOCALDISPATCH']) AS raisereglocaldispatch,
    avg(numbers['RAISEREGACTUALAVAILABILITY']) AS raiseregactualavailability,
    avg(numbers['LOWER6SECLOCALDISPATCH']) AS lower6seclocaldispatch,
    avg(numbers['LOWER6SECACTUALAVAILABILITY']) AS lower6secactualavailability,
    avg(numbers['LOWER60SECLOCALDISPATCH']) AS lower60seclocaldispatch,
    avg(numbers['LOWER60SECACTUALAVAILABILITY']) AS lower60secactualavailability,
    avg(numbers['LOWER5MINLOCALDISPATCH']) AS lower5minlocaldispatch,
    avg(numbers['LOWER5MINACTUALAVAILABILITY']) AS lower5minactualavailability,
    avg(numbers['LOWERREGLOCALDISPATCH']) AS lowerreglocaldispatch,
    avg(numbers['LOWERREGACTUALAVAILABILITY']) AS lowerregactualavailability
FROM market_report_records
WHERE folder = 'DISPATCHREGIONSUM' AND settlementdate IS NOT NULL AND regionid IS NOT NULL
GROUP BY obs_date, regionid
