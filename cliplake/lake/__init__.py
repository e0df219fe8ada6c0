"""Maintenance jobs and health checks for the snapshot tables."""
