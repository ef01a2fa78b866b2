"""creaseline: head-to-head analytics for ball-by-ball match logs on Spark.

Raw match logs become validated deliveries; deliveries become outcome
probabilities for every batter/bowler pair; sparse pairs are backed off to
k-means player clusters or to matrix-completion (ALS) estimates; and the
estimates are applied to whole tables of balls to give survival curves,
sampled outcomes, running scores and match results.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans a whole job at once.
"""

__version__ = "0.1.0"
