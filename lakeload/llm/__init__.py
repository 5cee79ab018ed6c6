"""Training corpus preparation: scoring, deduplication, scrubbing, mixing and tokenization.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``; vector operators
take one with an integer ``vec_id`` and an array ``embedding``. Other columns never affect a result.
Operators that return their input rows overwrite any column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
