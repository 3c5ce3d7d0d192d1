"""Training-data operators: scoring, filtering, deduplication, search, mixing and tokenizing of documents.

Each module holds one operator with its own general interface and a thin
``(spark, folder)`` query over the ``documents`` or ``embeddings`` table.
"""
