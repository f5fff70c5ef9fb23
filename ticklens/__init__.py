"""Tick analytics on Spark: landing, moving statistics, z-scores, first passage and loading.

Subpackages:

- ``functions``: Column expressions (time grids and ISO texts, JSON decoding, pane merging).
- ``sources``: declared schemas and readers for logs, captures and stored documents; sinks.
- ``operators``: DataFrame -> DataFrame building blocks of the pipeline.
- ``plans``: named batch queries over a folder of tables, and batch jobs with their sinks.
- ``streaming``: the same jobs on Structured Streaming with watermarks and checkpoints.
"""

__version__ = "0.1.0"
