"""Name-based record linkage between a music catalogue and an award register, built on Spark.

``laurelink.plans`` contains the runnable jobs; the other packages contain the DataFrame
transformations those jobs use.
"""

__version__ = "0.1.0"
