"""Order and review analytics for a multi-site restaurant group, as Spark DataFrame jobs.

Layers: raw extracts and topic messages (bronze), validated latest-state facts and versioned
dimensions (silver), and daily and per-entity aggregates with dashboard metrics (gold).
"""

__version__ = "0.1.0"
