"""paddock: a Spark-native toolkit for loading and analysing dimensional warehouses.

Generic operators (``paddock.operators``, ``paddock.functions``, ``paddock.sources``)
take DataFrames and column names. ``paddock.plans`` composes them into a motor-racing
results warehouse: typed sources, dimensions, facts, incremental loads, quality checks
and OLAP queries. ``paddock.streaming`` keeps lap and race-weekend tables current from
streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
