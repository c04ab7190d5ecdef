"""Jobs over the order-processing tables.

Every public job takes ``(spark, base)`` where ``base`` is the folder holding
the landed tables, and returns its result as a DataFrame. Jobs that land
tables write them under a fresh folder of the session's shared storage
(``goldleaf.sources.storage``).
"""
