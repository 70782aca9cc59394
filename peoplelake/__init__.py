"""peoplelake: an HR warehouse built on Spark DataFrames.

Raw employee extracts are loaded as text (bronze), profiled for missing,
duplicate, out-of-range and orphaned values, cleaned into typed tables
(silver) and published either as wide views or as a star schema with
surrogate keys (gold). Every step is a plain DataFrame transformation, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["schema", "session"]
