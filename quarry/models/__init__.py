"""Models: the ALS recommender and the survival classifier, on ``pyspark.ml``."""
