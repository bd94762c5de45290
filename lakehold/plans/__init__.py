"""Plans: the lakehouse's jobs, composed from sources, functions and operators.

Each module holds DataFrame -> DataFrame transforms (shared by batch and streaming runs)
and job functions ``name(spark, source_dir, ...)`` that read the named input tables from
``source_dir`` and return the job's result as a DataFrame.
"""
