-- Every reading, with its ten values as a list and whether its instant is in the years 2000 to 2099.
SELECT loc_id, ts, dt, landed_at,
       [data.s_01, data.s_02, data.s_03, data.s_04, data.s_05,
        data.s_06, data.s_07, data.s_08, data.s_09, data.s_10] AS vals,
       coalesce(ts >= 946684800 AND ts < 4102444800, false) AS plausible
FROM hub_readings
