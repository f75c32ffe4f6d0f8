"""Structured Streaming versions of the batch jobs. Each resumes from its checkpoint on restart."""
