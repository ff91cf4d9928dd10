SELECT s.record_id, s.series_id, s."timestamp", c.carbon_intensity_forecast, c.carbon_intensity_actual,
       c.carbon_intensity_index
FROM ({series}) s
LEFT JOIN (SELECT DISTINCT * FROM carbon_intensity) c ON make_timestamp(epoch_us(c.datetime_from)) = s."timestamp"
