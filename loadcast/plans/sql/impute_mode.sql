WITH m AS (SELECT city FROM series_sites WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT series_id, coalesce(city, (SELECT city FROM m), 'unknown') AS city FROM series_sites
