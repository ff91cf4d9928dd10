WITH weather AS (
  SELECT city, CAST(datetime AS DATE) AS day, greatest(18 - median(temperature_c), 0) AS hdd
  FROM (SELECT DISTINCT * FROM weather_obs) WHERE temperature_c IS NOT NULL GROUP BY ALL
), days AS (
  SELECT series_id, city, hdd, demand
  FROM (SELECT series_id, settlement_date AS day, avg(ND) AS demand FROM ({current_demand}) WHERE ND IS NOT NULL GROUP BY ALL)
  JOIN series_sites USING (series_id) JOIN weather USING (city, day)
)
SELECT series_id, count(*) AS days,
       CASE WHEN min(hdd) < max(hdd) THEN regr_intercept(demand, hdd) END AS base_mw,
       CASE WHEN min(hdd) < max(hdd) THEN regr_slope(demand, hdd) END AS mw_per_degree,
       CASE WHEN min(hdd) < max(hdd) AND min(demand) < max(demand) THEN regr_r2(demand, hdd) END AS r2
FROM days GROUP BY series_id
