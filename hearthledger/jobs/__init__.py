"""Batch jobs that write tables and publish reports. Each is safe to interrupt and rerun."""
