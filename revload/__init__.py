"""Subscription revenue vs. support load analytics, from CSV exports to executive reports."""

__version__ = "0.2.0"
