"""supplyweave: retail supply-chain analytics on Spark.

Raw master exports and event topics become bronze, silver and gold tables,
quality reports and a property graph, all as DataFrame and Structured
Streaming jobs.  Start with :mod:`supplyweave.queries` for ready-made
entry points, or compose the operators in :mod:`supplyweave.operators`.
"""

__version__ = "0.1.0"
