"""Bayesian model selection on Spark.

evidentia compares statistical models of the rows of large tables and streams:
conjugate marginal likelihoods per group, Bayes factors and posterior model
probabilities, information criteria and predictive scores, Bayesian regression
and feature selection, latent dimension and mixture size selection, change
points and streaming evidence monitors.  All work over rows runs as Spark
DataFrame jobs; Python only touches per-group summaries of bounded size.

Layout:
    functions   Column expressions (log-gamma, conjugate evidences, in-row ranking)
    operators   reusable DataFrame -> DataFrame operators
    sources     table schemas, readers, cleaning rules and table writers
    plans       the named jobs over the observation tables
    streaming   Structured Streaming ingest and evidence monitors
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, mapInPandas functions) is
# shipped with the task by value, so executors need no installed copy of the
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
