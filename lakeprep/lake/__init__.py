"""Maintenance and reporting for data lake files."""
