"""clickscope: click-through-rate analytics on Spark.

Profiles a labelled impression table, derives time features, draws
reproducible samples and splits, encodes categories, trains and tunes
multilayer perceptrons, evaluates scored runs and explains predictions.
Every operator is a DataFrame function or a ``pyspark.ml`` stage that runs
over whole tables on the caller's session.
"""

__version__ = "0.1.0"
