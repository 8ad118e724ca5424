"""Models that predict expected values for new trips, used to detect anomalous data loads."""
