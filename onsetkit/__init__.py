"""onsetkit: cohort selection and pre-event feature extraction on timestamped event tables.

The library is a set of composable ``DataFrame -> DataFrame`` functions built on
Spark's own expressions.  Intensive-care records are the first use: matching
antibiotics with cultures to find suspected infection, finding the onset of
sepsis from organ-failure scores, and turning the vital signs before onset into
binned features, training labels and evaluation metrics.

Subpackages
-----------
functions   column expressions: time bins, intervals, code mapping, text normalisation
operators   generic DataFrame operators: band joins, numbering, earliest-per-group,
            bin statistics, source priority, grids, bounded broadcast
sources     table readers with declared schemas, ingestion with quarantine, cohort import
plans       the clinical jobs composed from the operators
streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
