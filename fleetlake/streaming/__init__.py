"""Live tables and alerts on Structured Streaming. Every job resumes from its checkpoint."""
