"""Jobs that transfer, aggregate and monitor network flow records."""
