"""Operators that prepare text, vectors and conversations for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame, and a
job ``(spark, tables_dir) -> DataFrame`` that applies it to a folder of tables.
"""
