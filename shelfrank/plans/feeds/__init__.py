"""Maintenance and monitoring of the raw topics and the event archive."""
