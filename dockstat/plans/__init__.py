"""End-to-end jobs over a folder of message-log tables.  Each public function
takes ``(spark, tables_dir)`` and returns a DataFrame."""
