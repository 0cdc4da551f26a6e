"""Text-corpus preparation for language-model training: extraction, filtering, deduplication,
redaction, tokenisation and packing of document tables.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and a thin
job ``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
