"""Predefined analytical queries over a crawl warehouse.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables declared in
``repostnet.sources.tables``, and returns a DataFrame. Queries that write files use a new scratch
directory; call the jobs in ``repostnet.plans`` and ``repostnet.streaming`` to set the output path.

Constants ending in ``_SQL`` hold the equivalent DuckDB queries. The tests compare both results.
"""
