"""Streaming versions of the operators, run one micro-batch at a time.

Spark's watermark advances only between batches, and its keyed state processes each key in a single task. These
jobs must produce the same output regardless of batch boundaries, even if one vessel id accounts for a third of
the stream. Each micro-batch therefore runs the batch operators on its new rows plus a small amount of state,
which is stored as Parquet tables in shared storage and committed together with the batch.
"""
