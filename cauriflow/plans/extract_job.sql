SELECT * FROM csv_brutes
