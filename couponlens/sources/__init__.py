"""Scans of the raw coupon logs and the sinks the jobs write to."""
