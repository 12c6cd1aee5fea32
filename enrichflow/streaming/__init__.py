"""Structured Streaming versions of the jobs: files arriving in a folder are processed
incrementally, with progress and state kept in a checkpoint so a restart resumes
without loss or duplicates."""
