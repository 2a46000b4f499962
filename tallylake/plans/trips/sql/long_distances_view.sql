SELECT distance, total, vendor_id, pickup_date, dropoff_date, rank() OVER (ORDER BY total NULLS FIRST, distance) AS sort_rank
FROM ($reported_trips)
WHERE distance > 35 OR isnan(distance)
