"""Named jobs over a folder of review tables, grouped by area.

Every job takes a ``SparkSession`` and the folder holding the tables
(``reviews.parquet``, ``review_lines.parquet``, ...) and returns a
DataFrame. Jobs that produce tables write them to a fresh folder under
the session's shared checkpoint folder and return the written table.
"""
