"""Preparing text corpora for language-model training: filtering, de-duplication, tokenizing.

Python functions of this package travel to the executors inside the jobs that use them, so the
package only has to be installed where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
