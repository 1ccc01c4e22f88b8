"""Record schemas, message-log readers, parsers, feed flattening and sinks."""
