"""Test data builders, independent reference implementations, and comparison helpers."""
