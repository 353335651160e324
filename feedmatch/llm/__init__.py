"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operator with a general interface and one ready query
``(spark, folder)`` over the stored ``documents`` or ``pages`` table.
"""
