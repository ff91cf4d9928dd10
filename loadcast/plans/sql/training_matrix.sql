SELECT * FROM ({training_table}) WHERE target IS NOT NULL
