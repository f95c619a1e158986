"""Spark jobs for transcribed document collections and the text recognisers evaluated on them.

The package turns exported page XML, line datasets, model cards and recognition outputs into
DataFrames, and builds the corpus conversion, dataset inspection and recogniser evaluation
reports on top of them.  Every public function takes and returns DataFrames; nothing is
collected to the driver except small rule tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
