"""Column expressions: body decoding, key/value parsing, event time, time buckets, line rendering."""
