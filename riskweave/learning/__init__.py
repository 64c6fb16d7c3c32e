"""Models fitted to documents, histories and loan outcomes."""
