"""geotide: counting geo-located position reports with Spark DataFrames and Structured Streaming.

Subpackages:
  functions  column expressions (time buckets, payload decoding, wire codecs)
  sources    table and stream readers with declared schemas, and sinks
  operators  DataFrame -> DataFrame transformations (dedup, decode, windows, lookups)
  plans      whole queries over a folder of tables, returning DataFrames
  streaming  incremental jobs driven by Structured Streaming
"""

__version__ = "0.1.0"
