"""Distributed training, persistence and scoring of extremely randomized trees on Spark.

Implements Geurts, Ernst and Wehenkel, "Extremely randomized trees", Machine Learning 63(1), 2006.
MLlib's random forests cannot be configured to do this: they search for the best split threshold
instead of sampling one at random.
"""
