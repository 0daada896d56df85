"""ledgerlake: a PySpark warehouse for retail-banking extracts (bronze, silver, gold,
reports, checks and streams)."""
