"""Predefined queries over a directory of corpus tables, each taking ``(spark, data_dir)``.

Queries that write files use a new directory in the shared scratch space. To set the output paths,
call the underlying job in ``duologue.plans`` or ``duologue.streaming`` directly.
"""
