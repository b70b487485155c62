"""postpulse: Spark jobs that study engagement with social-media posts.

The library flattens raw JSON posts into feature tables, audits damaged CSV
exports, labels post text with sentiment and emotion through batched
inference, computes grouped means, correlations, quartiles, histograms and
scatter data, and fits and evaluates a linear model of popularity.  Every
step is a DataFrame operation that Spark plans, partitions and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
