"""Restaurant loyalty and pizza-delivery analytics as Spark DataFrame jobs.

``platewise.operators`` holds the operators (functions from DataFrames to a
DataFrame), ``platewise.plans.jobs`` ready-to-run jobs over a folder of
tables, ``platewise.streaming`` the incremental versions of the cleaning and
counting jobs.
"""
