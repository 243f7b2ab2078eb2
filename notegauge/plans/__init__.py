"""Batch jobs that connect operators to stored tables and are safe to rerun after interruption."""
