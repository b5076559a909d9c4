SELECT trip_id, store_and_fwd_flag FROM taxi_trips
