"""Business jobs and queries, with one package per partner or subject area.

Each module defines DataFrame transformations, followed by its entry points. Every entry point takes
``(spark, data_dir)`` and returns a DataFrame. Those that publish files also take ``out_dir`` and, for monthly
jobs, ``months``. Without an ``out_dir`` they perform a dry run that writes to scratch storage.
"""
