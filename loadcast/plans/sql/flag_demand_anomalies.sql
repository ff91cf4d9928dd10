WITH readings AS (SELECT series_id, settlement_date, SETTLEMENT_PERIOD, ND, isodow(settlement_date) > 5 AS weekend FROM ({readings})),
expected AS (
  SELECT r.series_id, r.settlement_date, r.SETTLEMENT_PERIOD, r.ND, median(p.ND) AS expected_demand
  FROM readings r LEFT JOIN readings p ON p.series_id = r.series_id AND p.SETTLEMENT_PERIOD = r.SETTLEMENT_PERIOD AND p.weekend = r.weekend
    AND p.settlement_date <> r.settlement_date AND abs(p.settlement_date - r.settlement_date) <= 14
  GROUP BY ALL
), scored AS (
  SELECT *, (ND - expected_demand) / (median(abs(ND - expected_demand)) OVER (PARTITION BY series_id) + 0.000001) AS demand_anomaly_score FROM expected
)
SELECT *, coalesce(abs(demand_anomaly_score) > 6, false) AS is_anomaly FROM scored
