"""Structured Streaming consumers of the payment and write-off feeds.

Each consumer stores its tables and checkpoint in a warehouse, and can be restarted at any point
without losing or duplicating rows. Late payments must never be dropped, so no consumer
uses a watermark.
"""
