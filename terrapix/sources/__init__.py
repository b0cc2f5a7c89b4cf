"""Readers and writers: the declared input tables, record files and the bucket listing."""
