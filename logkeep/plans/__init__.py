"""Batch jobs that modify stored tables and folders. Each can be interrupted at any point and safely rerun."""
