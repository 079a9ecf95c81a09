"""Readers: topic envelopes, delimited and text files, JDBC tables and Kafka."""
