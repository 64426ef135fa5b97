"""Jobs over a folder of warehouse tables.

Every job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(landing, staging, loads) write under a new run folder of the shared work
area (see ``starhouse.session.work_dir``) unless given one.
"""
