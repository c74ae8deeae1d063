"""termsift: TF-IDF indexing and keyword search as Spark DataFrame jobs.

The package turns a corpus (a listing of raw files, a directory, or a table of
texts) into log-scaled term weights, stores them as a reusable index, and
scores and ranks documents against keyword queries.  Every step is a function
from DataFrames to DataFrames built from Spark's own expressions, so the same
code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions shared by several jobs (tokenizer, decoding)
* ``sources``    corpus listings, decoded texts, stored result files
* ``operators``  the table operations: counting, weighting, search, ranking
* ``plans``      whole jobs over a folder of tables or over stored outputs
* ``streaming``  Structured Streaming versions of the change-feed and query jobs
"""

__version__ = "0.1.0"
