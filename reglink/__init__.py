"""reglink: address linking, data-quality and contract reporting on Spark DataFrames.

The library links customer subscriptions to the entrances of a building register, keeps the
link table current through batch and streaming upserts, reports unmatched and duplicate
records, finds network-circuit contracts near expiry and audits keys and ids.

Every operator is a function from DataFrames to DataFrames built from Spark built-ins, so
Catalyst can push filters and prune columns and adaptive execution can pick join strategies
at run time. I/O lives in :mod:`reglink.sources`, end-to-end jobs in :mod:`reglink.plans` and
the streaming jobs in :mod:`reglink.streaming`.
"""

__version__ = "0.1.0"
