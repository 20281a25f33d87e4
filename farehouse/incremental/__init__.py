"""Tables maintained by incremental merges instead of full rebuilds.

Each job runs once per entry in ``cuts``. An entry is that run's cutoff: the latest sync time it may
read. A scheduler passes its own logical time, or None to process everything delivered so far.
"""
