"""seisflow: seismic event feed processing on Spark.

Ingest windowed feed features (or raw FeatureCollection documents), clean and
validate them, assign each event its nearest country, merge new events
insert-only into a day-partitioned fact table, and maintain the daily country
summary and the magnitude-class summary, in batch or with Structured
Streaming. ``seisflow.plans`` holds the ready-made jobs; the other packages
hold the column functions, operators, sources and streams they are made of.
"""
