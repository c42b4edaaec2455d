"""equilens: equity market analytics as Spark DataFrame jobs.

Every symbol, portfolio and user is processed at once: price bars become
indicators, signals, features, model predictions and backtests; order ledgers
become holdings and valuations; news becomes sentiment; user rules become
alerts.  Batch jobs live in ``plans``; the building blocks they compose live
in ``sources`` (ingest and sinks), ``operators`` (DataFrame -> DataFrame
steps) and ``functions`` (column expressions).  ``streaming`` holds the
Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value into Python tasks, so
    executors run the Arrow kernels without the package being installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
