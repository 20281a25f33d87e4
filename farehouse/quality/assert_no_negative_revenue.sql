SELECT * FROM int_trips_enriched WHERE net_revenue < 0
