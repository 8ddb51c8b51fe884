"""Structured Streaming versions of the incremental jobs.

Every stream reads a landing folder of Parquet files, keeps its progress (and
any per-key state) in a checkpoint, and writes a table whose final contents
equal the batch job over everything that has landed. ``trigger(availableNow)``
drains what is there and stops, so the same code runs as a scheduled
incremental job or, with a processing-time trigger, continuously.

Modules: ``report_stream``, ``envelope_stream``, ``serving_stream``,
``cube_stream`` and ``panel_stream`` (one ``start_*`` function that starts the
query and one job function each), ``sources`` (landing-folder readers),
``upsert`` (the in-place bucket sink) and ``triggers``.
"""
