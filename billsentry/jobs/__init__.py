"""Batch jobs that write files and tables. Each can be interrupted at any point and safely rerun."""
