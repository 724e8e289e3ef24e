"""Plans: jobs that wire sources, operators and sinks into runnable units.

Every job takes ``(spark, source_dir)``: the folder holding the stored
tables (one Parquet table per name) and returns a DataFrame.
"""
