"""Readers and writers of the station tables, the topic and the stored table."""
