"""Query-level jobs: each reads the bronze tables under a folder and
returns the job's result DataFrame.  Every function takes
``(spark, source_dir, **parameters)``."""
