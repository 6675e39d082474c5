"""Operators for preparing language-model training text at scale.

Functions of this package that run inside tasks travel with the job, so the
package needs to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
