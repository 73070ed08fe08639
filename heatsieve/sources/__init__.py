"""Event sources: topics, text files and stored tables."""
