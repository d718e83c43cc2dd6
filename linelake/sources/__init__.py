"""Data sources and sinks: topics, Bronze, Silver, the catalog and relational stores."""
