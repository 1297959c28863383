"""Ready-made jobs. Each takes a session and the folder holding the input
tables and returns a DataFrame: ``reports`` only reads, ``jobs`` builds and
maintains stored tables in a warehouse folder (``warehouse``)."""
