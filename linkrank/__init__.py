"""Link-graph ranking on Spark.

Loads link files (``SRC: DST DST ...`` lines) and title files into DataFrames,
ranks pages with undamped and taxed PageRank, and reports or writes the best
titled pages.  Around that core sit graph profiles, crawl-record cleaning,
link-change merging, streaming maintenance and spam-oriented rankings.
Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
