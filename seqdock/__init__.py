"""seqdock: sequencing-facility data preparation on Spark.

Loads sample sheets into tables, catalogs run folders and FASTQ outputs, cuts
base calls into reads, assigns reads to samples by barcode, writes per-sample
FASTQ files and reports job status in batch or as a stream.  Every job is a
DataFrame or Structured Streaming plan; see README.md for the module map.

The few Python functions that run inside tasks (Arrow batch helpers) are
pickled by value, so executors need pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
