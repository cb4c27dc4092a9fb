"""encore: a Spark-native loader for listening-activity logs and a song catalog.

Raw JSON activity logs and catalog records are staged, merged into a star schema
(users, songs, artists, times dimensions and a song-play fact) and checked by
data-quality rules. Reports over the activity log, streaming variants of the
loads, approximate aggregates and graph analyses are built on the same
DataFrame operators.

Subpackages:
    functions  -- column expressions (ids, epoch conversions, defaults)
    sources    -- readers and validators for raw JSON lines and files
    operators  -- reusable DataFrame operators (best row per key, keyed merges,
                  quality checks, sinks)
    plans      -- the star-schema loads and the reports, composed from operators
    streaming  -- Structured Streaming versions of ingest and keyed loads
"""

__version__ = "0.1.0"
