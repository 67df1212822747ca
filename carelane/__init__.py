"""carelane: readmission-risk analytics on Spark.

Cleans and scores hospital encounter records in batch and on streams, keeps
a versioned training history, builds model features, trains and compares
classifiers with MLlib, and answers the reporting queries of the clinical
and model-quality dashboards.  Every job is a DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
