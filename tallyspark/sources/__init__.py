"""Readers and writers: raw feeds, the stored count table and the site registry."""
