"""reelscope: review analytics on Apache Spark.

Browse, search, word statistics and a Naive Bayes sentiment model over
large tables of labelled movie reviews, built from DataFrame expressions
and MLlib pipelines.
"""

__version__ = "0.1.0"
