SELECT row_number() OVER (
           ORDER BY distance NULLS FIRST, total NULLS FIRST, pickup_date NULLS FIRST, dropoff_date NULLS FIRST,
                    vendor_id NULLS FIRST
       ) AS row_no, *
FROM ($reported_trips)
