"""Jobs over a folder of tables.

Every job takes ``(spark, table_dir)``, reads the tables it needs from that
folder and returns a DataFrame; jobs that store results write under the
session's shared checkpoint folder and return what they wrote, read back.
"""
