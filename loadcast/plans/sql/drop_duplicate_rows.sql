SELECT DISTINCT * FROM demand_records
