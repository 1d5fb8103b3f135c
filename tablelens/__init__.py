"""tablelens: Spark-native cleaning, profiling, ranking and regression for catalogue tables.

Operators take and return DataFrames (or Columns) and know nothing about films; the film
analysis in ``tablelens.plans`` composes them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
