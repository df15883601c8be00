"""signalframe: market time-series research as Spark DataFrame jobs.

From raw vendor deliveries of daily price bars for any number of
instruments, the package builds canonical bars, checks their quality,
recomputes technical indicators, derives labelled feature tables,
selects features, tunes boosted-tree classifiers with time-ordered
validation, evaluates stored predictions and turns them into trade,
equity and risk tables.  Every step is a function from DataFrames to a
DataFrame, keyed by instrument (and run, model or strategy), so one job
handles thousands of series at once.
"""

__version__ = "0.1.0"

try:
    # Ship this package's code inside task closures (grouped pandas functions),
    # so executors need no installed copy of it.
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
