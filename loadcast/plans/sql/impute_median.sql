WITH s AS ({series}),
m AS (SELECT series_id, median(ND) AS m_nd, median(TSD) AS m_tsd, median(ENGLAND_WALES_DEMAND) AS m_ew
      FROM s GROUP BY series_id)
SELECT s.record_id, s.series_id, coalesce(s.ND, m.m_nd) AS ND, coalesce(s.TSD, m.m_tsd) AS TSD,
       coalesce(s.ENGLAND_WALES_DEMAND, m.m_ew) AS ENGLAND_WALES_DEMAND
FROM s LEFT JOIN m ON m.series_id = s.series_id
