"""dwcforge: clean, link and publish natural-history collection records with Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame ->
DataFrame steps), ``sources`` (readers), ``sinks`` (writers and loads),
``plans`` (recipes, dataset runs, jobs and reports) and ``streaming``.
"""

__version__ = "0.1.0"
