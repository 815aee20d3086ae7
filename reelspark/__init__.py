"""Movie recommendation analytics on Spark DataFrames.

Loaders turn raw catalog, rating and tag lines into typed tables; operators
compute catalog enrichment, rating statistics, factor-model recommendations,
similarity, search and hybrid lists; jobs wire them into the batch and
streaming pipelines a data team runs.
"""

__version__ = "0.1.0"
