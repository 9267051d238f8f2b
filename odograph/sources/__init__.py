"""Event sources: live Kafka topics, topic captures and stored tables."""
