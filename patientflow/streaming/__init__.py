"""Structured Streaming jobs that incrementally update tables from their sources.

Rows can arrive years late and must not be dropped, so there is no watermark. Simple aggregations use Spark's
state store. Jobs that need joins or a patient's ordered history process each micro-batch against their stored
tables instead, because Spark can only split skewed keys in batch queries. In both cases, a micro-batch writes
only the changed rows.

By default a job processes the available data, stops and returns its table; rerun it with the same ``target`` to
resume. Set ``every`` to a trigger interval, such as '5 minutes', to keep it running.
"""
