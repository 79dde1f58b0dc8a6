"""Complete jobs over a folder of landed tables.

Each job is a function ``(spark, folder) -> DataFrame``: it reads the landed
tables under ``folder``, writes any intermediate or exported output under a
fresh folder inside ``spark.checkpoint.dir``, and returns its result as a
DataFrame.
"""
