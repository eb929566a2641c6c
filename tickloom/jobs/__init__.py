"""Scheduled table maintenance jobs. Each is safe to retry after a failure."""
