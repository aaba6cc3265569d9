"""Text and vector operations for preparing language-model training data.

Functions of this package that run inside tasks are sent to the executors with
the job, so the executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
