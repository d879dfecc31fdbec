"""amity: friend-graph, rating, clustering and classification jobs on Spark.

Every operator is a function from DataFrames to a DataFrame.  The sub-packages are:

* ``sources``   typed readers for the tables and the line-oriented text formats, and text sinks
* ``functions`` column expressions (id parsing, dates, labels, genre phrases, vector math)
* ``operators`` the relational, graph, rating, clustering, factorization and learning operators
* ``plans``     named end-to-end jobs that read a folder of tables and compose the operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
