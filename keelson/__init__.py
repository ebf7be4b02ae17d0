"""keelson: Spark jobs that turn parent/child research-project archives into one
clean, analysis-ready table, load it into a keyed target and score its quality.

Sub-packages:
  functions  column expressions (text cleaning, key canonicalisation, coercion, lists)
  sources    readers for the raw tables, JSON archive members, CSV members, ZIP archives
  operators  DataFrame -> DataFrame building blocks (rollups, joins, dedup, sinks, profiles)
  plans      whole jobs, each a function of (spark, data_dir) returning a DataFrame
  streaming  Structured Streaming variants of the ingest, rollup, upsert and monitor jobs
"""

__version__ = "0.1.0"


def _ship_code() -> None:
    # Python tasks carry this package's functions with them, so executors need
    # no installed copy of it.
    from pyspark import cloudpickle

    import keelson

    try:
        cloudpickle.register_pickle_by_value(keelson)
    except (ValueError, ImportError):
        pass


_ship_code()
