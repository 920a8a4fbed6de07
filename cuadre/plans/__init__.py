"""Batch jobs. Each takes its locations as arguments and publishes its output atomically."""
