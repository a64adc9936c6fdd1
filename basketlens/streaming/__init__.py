"""Structured Streaming jobs over the web event and restaurant sales feeds.

Pattern shared by the jobs:

* The feed is a folder of Parquet files that keeps receiving new files
  (``event_stream`` / ``sales_stream``), read with the fixed schema.
* Running state lives in Spark's state store (a streaming aggregation in
  update mode), checkpointed to shared storage, so a restarted query resumes
  from its last committed batch.
* ``foreachBatch`` writes the keys whose value changed into a merge-on-read
  table partitioned by batch id (``upsert.write_changes``). A replayed batch
  overwrites its own partition, so a restart never doubles a row, and
  ``upsert.read_current`` resolves the latest value of every key.
* Tables whose rows per key form a set (a visit with one row per matching
  campaign) are replaced set by set with tombstones (``upsert.write_row_sets``).
* Reports that sum over all visits (the live product funnel) are kept by
  deltas: a per-visit state function emits the change of the visit's
  contribution, and each batch adds the summed changes to the stored report.
"""
