"""Jobs that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters, and a ``run_*`` function that applies it to a folder of tables.
"""
