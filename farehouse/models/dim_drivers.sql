SELECT * FROM int_driver_metrics
