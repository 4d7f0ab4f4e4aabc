"""Weekly jobs and one entry point per named query."""
