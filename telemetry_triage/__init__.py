"""Malware triage on program telemetry, as Spark DataFrame and streaming jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (tables, files, models), ``model`` (the boosted-tree
classifier), ``streaming`` (stream sources and sinks) and ``plans`` (the jobs).
"""
