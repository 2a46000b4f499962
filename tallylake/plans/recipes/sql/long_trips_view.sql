SELECT vendor_id, count(*) AS long_trips FROM ($long_distances_view) GROUP BY vendor_id
