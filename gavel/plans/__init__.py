"""Named queries over a tables folder.

Every function here takes ``(spark, tables_dir)`` plus keyword parameters,
reads the tables it needs with declared schemas, and returns a DataFrame.
"""
