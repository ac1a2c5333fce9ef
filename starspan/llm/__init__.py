"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Functions that run on executors are pickled
by value, so executors need numpy, pandas, pyarrow, tokenizers and sentencepiece installed, but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
