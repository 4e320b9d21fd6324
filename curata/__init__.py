"""curata: curation of a multi-site longitudinal study on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers, landing,
sinks, stored tables), ``operators`` (DataFrame-to-DataFrame steps), ``plans``
(jobs over the landed tables) and ``streaming`` (the upload summary stream).
"""
