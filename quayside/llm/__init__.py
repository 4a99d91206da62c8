"""Text corpus preprocessing for language model training.

A *document* is a row with an integer ``doc_id`` and a ``text``. Each operator returns either a fixed
output schema, or input rows with their columns unchanged. Extra input columns therefore never
collide with output columns, regardless of name, and an empty input gives an empty result.

See README.md in this directory for how to use each operator.
"""

from pyspark import cloudpickle

import quayside

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(quayside)
