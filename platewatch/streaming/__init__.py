"""Structured Streaming jobs over the update feed and the request log.

The source sends corrections for visits that are years old, so no job uses a watermark and late data is
never dropped. To keep state small, jobs store only keys and hashes, never rows or lists, in the RocksDB
state store. Every job can be stopped at any point and restarted from its directory.
"""
