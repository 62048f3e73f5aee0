"""Record sources and message sinks backed by files or Kafka."""
