"""Train MLlib tree models from histograms that Spark aggregates over blocks of binned rows.

MLlib's trainers keep several JVM objects per row and scan them at every tree level. This package
stores one byte per feature per row. Parameters, fitted models, scoring and persistence remain
MLlib's.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
