"""tabulo: profile, model, publish and spell tables as distributed Spark jobs.

Every operator takes and returns Spark DataFrames (or Column expressions), so the
work runs on the cluster; only small, bounded values (moments, bin bounds, bucket
counts, factor levels) ever reach the Spark driver.
"""

__version__ = "0.1.0"
