"""DataFrame-to-DataFrame operators for traffic logs, ratings and cell change logs."""
