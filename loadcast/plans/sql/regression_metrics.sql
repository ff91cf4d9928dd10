SELECT series_id, count(*) AS n, avg(abs(actual - predicted_demand)) AS mae,
       sqrt(avg((actual - predicted_demand) * (actual - predicted_demand))) AS rmse,
       CASE WHEN var_pop(actual) * count(*) = 0
            THEN CASE WHEN sum((actual - predicted_demand) * (actual - predicted_demand)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted_demand) * (actual - predicted_demand)) / (var_pop(actual) * count(*)) END AS r2
FROM ({naive}) WHERE actual IS NOT NULL GROUP BY series_id
