SELECT record_id,
       sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
       sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_cos,
       sin(2 * pi() * month("timestamp") / 12.0) AS month_sin, cos(2 * pi() * month("timestamp") / 12.0) AS month_cos,
       sin(2 * pi() * dayofyear("timestamp") / 365.25) AS doy_sin, cos(2 * pi() * dayofyear("timestamp") / 365.25) AS doy_cos
FROM ({series})
