"""segmint: customer segmentation and profitability analytics on Spark.

The package turns a monthly merchant ledger (activity, revenue and cost per
customer and month) into clustering features, fits and scores customer
segments, and reports each segment's size, financial contribution, churn,
lifetime, profit per active customer and category/channel/city mix.

Layout:

* ``sources``   - readers with declared schemas, ledger versioning, workbook decoding, sinks
* ``functions`` - column expressions (ticket, status, strict sums, rounding, city keys)
* ``operators`` - DataFrame -> DataFrame building blocks (churn, mix, quantiles,
  k-means, pairwise measures, PCA, medoids, hierarchy)
* ``plans``     - the runnable jobs, each taking ``(spark, data_dir, ...)``
* ``streaming`` - Structured Streaming versions of ledger maintenance and totals
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and ``mapInPandas``/``applyInPandas`` functions defined here
    then run on executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
