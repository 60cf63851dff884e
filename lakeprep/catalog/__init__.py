"""Catalog maintenance: crawling schemas, registering partitions and cloning tables."""
