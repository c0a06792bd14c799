"""Readers and writers: input folders, the lake, files, the catalog and the warehouse."""
