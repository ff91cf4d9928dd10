"""Sources and sinks: declared schemas, feed decoders, folder readers and writers."""
