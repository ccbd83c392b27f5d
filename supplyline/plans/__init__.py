"""Jobs: each reads the input tables of a data folder and composes operators into one result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``, pins the session to UTC
and returns a lazy DataFrame (jobs that maintain a stored table write it first and return
the written table).
"""
