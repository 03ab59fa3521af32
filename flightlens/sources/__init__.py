"""Readers and writers: project tables, landed pages, the versioned archive,
coverage state, the coordinate dimension and snapshot exports."""
