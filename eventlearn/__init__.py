"""eventlearn: feature, model and report jobs over event logs and passenger records, on Spark.

Modules:

- ``sources``: explicit schemas, readers and writers (Parquet, JSON lines, CSV).
- ``functions``: column expressions (event type refinement, issue text, labels)
  and text featurization stages.
- ``operators``: DataFrame operators (issue extraction, activity matrix,
  imputation and encoding, splits, tree rules, k-means helpers).
- ``plans``: end-to-end jobs, each taking a folder of tables or explicit paths.
- ``streaming``: the same jobs over the event log read as a stream.
"""

__version__ = "0.1.0"
