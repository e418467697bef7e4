"""Jobs: each reads the feed's tables from a folder and returns one DataFrame.

Every job has the signature `(spark, base_dir, **parameters)`. Jobs that write
tables put them under a fresh folder inside the session's shared checkpoint
directory (`spark.checkpoint.dir`), unless an explicit output path is given.
"""
