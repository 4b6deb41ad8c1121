-- uses: sensor_powers, current_mappings
SELECT loc_id, sensor_id, device, count(*) AS intervals,
       list_sort(list(power))[(count(*) + 9) // 10] AS standby_watts, standby_watts * 8.76 AS yearly_kwh
FROM sensor_powers LEFT JOIN current_mappings USING (loc_id, sensor_id)
GROUP BY loc_id, sensor_id, device
HAVING count(*) >= 10
