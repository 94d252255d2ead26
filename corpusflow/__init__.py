"""corpusflow: labelled-text analytics on Spark.

Ingest and validate landed CSV records, clean and encode text, split
reproducibly by class, train and apply multi-class text classifiers, keep a
history of predictions and runs, and report on all of it.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans a whole report in
one go.
"""

__version__ = "0.1.0"
