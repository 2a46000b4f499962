-- One row per trip and double column.
SELECT source_month, column_name, x
FROM taxi_trips UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    passenger_count, trip_distance, ratecodeid, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
))
