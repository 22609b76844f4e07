"""Jobs that process Avro person records."""
