"""DataFrame-to-DataFrame operators of the station jobs."""
