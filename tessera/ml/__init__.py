"""Features, classifiers and exact evaluation metrics on pyspark.ml."""
