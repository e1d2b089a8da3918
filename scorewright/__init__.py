"""scorewright: credit-risk analytics and application scoring on Spark.

The package turns raw consumer-credit application tables into engineered
features and repayment labels, cleans and encodes them, reports cohort,
vintage and scorecard risk, evaluates and monitors scores, trains and explains
tree models with Spark ML, and scores applications in batch or as a stream.

Layout:

- ``functions``: column expressions and distributed helpers (guarded
  division, seeded hashing, exact and approximate quantiles, bins, ranks).
- ``sources``: table readers with explicit schemas and the scoring-request
  validator.
- ``operators``: the analytical building blocks, each a ``DataFrame`` to
  ``DataFrame`` function or an ``Estimator`` / ``Model`` pair.
- ``plans``: named jobs that read a folder of tables and run one report or
  pipeline end to end.
- ``streaming``: Structured Streaming scoring and drift monitoring.
"""

__version__ = "0.1.0"
