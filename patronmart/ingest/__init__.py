"""Order line ingestion: parse text exports and merge later updates into the stored lines."""
