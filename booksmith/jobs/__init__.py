"""Entry points bound to a folder of tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns the job's result as a DataFrame.  Jobs that
write files put them in a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) unless told otherwise.
"""
