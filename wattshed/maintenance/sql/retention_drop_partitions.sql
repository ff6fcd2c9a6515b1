SELECT coalesce(strftime(timestamp, '%Y%m')::INT, 0) AS month, count(*) AS rows_before,
       if(month BETWEEN 1 AND 202411, 'dropped', 'kept') AS action,
       if(action = 'kept', rows_before, 0) AS rows_after
FROM energy_consumption_raw
GROUP BY month
