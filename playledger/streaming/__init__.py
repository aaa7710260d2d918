"""Streaming loads and aggregations, with exact results regardless of arrival order or restarts.

No stream uses a watermark, because arbitrarily late rows must still be counted. State is kept on
disk, either in RocksDB state stores or in the sink tables themselves.
"""
