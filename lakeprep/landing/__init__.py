"""Jobs that move landed profile files into date partitions."""
