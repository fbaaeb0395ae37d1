"""Readers and writers for the order service, the landing zone, the warehouse and persistent tables."""
