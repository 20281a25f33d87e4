SELECT * FROM int_rider_metrics
