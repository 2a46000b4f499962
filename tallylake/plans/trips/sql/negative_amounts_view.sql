SELECT total, distance, vendor_id, pickup_date, dropoff_date, rank() OVER (ORDER BY total) AS sort_rank
FROM ($reported_trips)
WHERE total < 0
