"""Structured Streaming jobs.

Offline plays can arrive weeks late and must still be counted, so most of these jobs cannot set a watermark,
and Spark's state store would have to retain their full history. Instead, they store state in Parquet tables
partitioned by month, and each batch reads only the affected partitions.
"""
