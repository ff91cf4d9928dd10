SELECT region, CAST(hour("timestamp") AS INTEGER) AS hour, avg(ND) AS mean_demand, count(*) AS records,
       count(DISTINCT series_id) AS series
FROM ({series}) WHERE ND IS NOT NULL GROUP BY 1, 2
