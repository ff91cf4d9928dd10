WITH s AS ({series}),
q AS (SELECT series_id, quantile_cont(ND, 0.25) AS p25, quantile_cont(ND, 0.75) AS p75 FROM s GROUP BY series_id)
SELECT s.record_id, s.series_id, s.ND,
       CASE WHEN s.ND < q.p25 THEN 1 ELSE 0 END AS demand_low,
       CASE WHEN s.ND > q.p75 THEN 1 ELSE 0 END AS demand_high
FROM s LEFT JOIN q ON q.series_id = s.series_id
