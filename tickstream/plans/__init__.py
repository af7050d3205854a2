"""Jobs over a folder of tables: each function takes a SparkSession and the
folder holding ``<table>.parquet`` files and returns the job's result as a
DataFrame.  Jobs that write (tables, quarantines, streams) write under the
session's checkpoint folder in a folder of their own and return what they
wrote, read back."""
