FROM energy_consumption_raw
EXCEPT ALL
FROM energy_consumption_raw WHERE voltage < 180 OR energy_kwh <= 0
