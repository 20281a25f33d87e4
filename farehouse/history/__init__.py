"""Change history and point-in-time lookups for driver status, vehicle and rating."""
