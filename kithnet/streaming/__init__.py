"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes a streaming DataFrame and a ``state_path``, which holds its
checkpoint and tables, and the matching ``read_*`` function returns the current result.
Restarting with the same path resumes from the checkpoint. For additional keyword arguments,
such as the trigger, see :func:`kithnet.streaming.feeds.start_foreach_batch`.

No job sets a watermark, so late data is never dropped and results don't depend on micro-batch
boundaries, arrival order or restarts. State therefore grows with the stream, so it is kept in
RocksDB unless the session configures another state store provider.
"""
