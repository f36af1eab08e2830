"""Jobs: each reads a folder of tables and returns the DataFrame of one result.

Every job takes (spark, tables_dir); jobs that write take their output location
from the session's shared checkpoint folder and never write over their inputs.
"""
