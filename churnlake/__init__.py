"""Churn lakehouse jobs on Spark: ingest, tables, reports, history, layout, models, scoring and streams.

Functions of this package that run inside Python workers (pandas UDFs and
``mapInPandas`` steps) are pickled by value, so executors need not have the
package installed; a job submitted from a notebook or a plain script runs
the same way as one whose package was shipped with ``--py-files``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
