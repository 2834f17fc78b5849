"""Scheduled jobs that run several tables together: the daily refresh."""
