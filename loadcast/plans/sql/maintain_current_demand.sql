SELECT * FROM ({current_demand})
