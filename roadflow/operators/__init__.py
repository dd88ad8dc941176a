"""DataFrame operators: decoding, deduplication, aggregation, joins and windows."""
