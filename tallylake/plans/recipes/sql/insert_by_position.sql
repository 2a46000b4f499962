SELECT * FROM ($reported_trips)
