"""Query plans over a folder of tables: each function takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet snapshot per table (``menu_csv``,
``drink_catalog``, ``menu_topic``, ``drink_topic``, ``nutrition_topic``).
Jobs that write topics or tables write them under a fresh folder inside the
session's shared checkpoint folder and return what they wrote.
"""
