"""Structured Streaming versions of ingest, windowed counts and keyed loads.

Every function takes a streaming DataFrame (any source: files, Kafka, ...)
and either returns a streaming DataFrame to be written by the caller, or
starts a query whose checkpoint lives in a folder the caller names.
"""
