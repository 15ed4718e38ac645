"""Item-to-item similarity on Spark DataFrames.

From a feed of user ratings and a movie catalogue, the library keeps one
current rating per user and movie, pairs the movies each user rates, scores
every pair (cosine, Pearson, half-centred cosine, adjusted cosine, Jaccard),
picks the top neighbours of one movie or of every movie, and re-ranks them by
shared content.  Every step is a lazy DataFrame transformation built from
Spark's own expressions, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
