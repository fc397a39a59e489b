"""Training, evaluation and explanation of retention models."""

from pyspark import cloudpickle

import stayline

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(stayline)
