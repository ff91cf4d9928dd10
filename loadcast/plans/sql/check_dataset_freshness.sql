WITH a AS (SELECT max(modificationTime) AS as_of FROM object_listing)
SELECT bucket, split_part(path, '/', 1) AS dataset, count(*) AS objects, sum(length) / 1048576.0 AS size_mib,
       count(*) FILTER (WHERE modificationTime > (SELECT as_of FROM a) - INTERVAL 7 DAY) AS recent_objects,
       count(*) FILTER (WHERE modificationTime > (SELECT as_of FROM a) - INTERVAL 7 DAY) > 0 AS is_fresh
FROM object_listing GROUP BY 1, 2
