"""matchframe: football match analytics on Spark.

Reads match results and betting odds (CSV exports and landed JSON feed documents),
cleans them with an audit of every dropped line, derives point-in-time team
features, fits goal-count regressors on a chronological split and grades the
predictions against the betting market.  Every stage is a ``DataFrame ->
DataFrame`` function that composes with ``DataFrame.transform``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
