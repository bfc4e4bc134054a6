"""Jobs: each takes a session and a folder of input tables and returns a DataFrame.

Every job reads the delivery history, the forecast requests or the raw
extracts from that folder with their declared schemas; jobs that publish a
table write it below the session's shared folder (``spark.checkpoint.dir``)
unless given an output path.
"""
