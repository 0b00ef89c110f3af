"""tessera: Spark jobs for movie ratings and IoT telemetry, batch and streaming.

Subpackages: ``functions`` (column expressions), ``sources`` (files, object
stores, topics), ``operators`` (DataFrame transforms), ``streaming`` (stream
building blocks) and ``plans`` (whole jobs).
"""
