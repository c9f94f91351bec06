"""Structured Streaming jobs that update tables incrementally.

Each job takes raw streams and a folder for its checkpoint and tables, and resumes from the
checkpoint when restarted with the same folder. No job uses a watermark: invoices can arrive over a
year late or be dated decades ahead, and neither case may cause rows to be dropped.
"""
