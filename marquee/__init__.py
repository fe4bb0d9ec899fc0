"""marquee: movie-rating analytics on Spark.

Batch and streaming jobs that load rating and catalogue deliveries into keyed
tables, decode rating messages, keep per-movie statistics and sliding-window
averages current, and answer catalogue search, facet and lookup queries.
Every job is a DataFrame / Structured Streaming plan; see README.md.
"""

__version__ = "0.1.0"
