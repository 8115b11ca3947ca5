"""keyedflow: keep keyed tables and a nested profile table up to date on Spark.

The library covers the life of a keyed table built from commits of change rows:

* ``sources``   - reading change rows and commit logs, snapshots, bucketed table
  storage, CSV and Parquet files, catalog registration;
* ``operators`` - latest row per key, keyed merge with update/insert rules,
  schema conformance, validation with quarantine, validity history;
* ``functions`` - column helpers (nesting, epoch seconds, key forms) and
  seeded synthetic attribute generators;
* ``streaming`` - checkpointed incremental merges on Structured Streaming;
* ``plans``     - the end-to-end jobs of the user-profile pipeline.
"""

from keyedflow.session import build_session, shared_folder, new_run_folder

__all__ = ["build_session", "shared_folder", "new_run_folder"]
