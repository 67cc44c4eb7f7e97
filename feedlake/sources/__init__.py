"""Data sources and sinks: files, stored tables, the web, a chat model and a database."""
