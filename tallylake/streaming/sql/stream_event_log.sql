SELECT * FROM ($first_deliveries)
