"""Batch jobs that read from and write to storage paths, and can resume after an interruption."""
