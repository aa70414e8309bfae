"""Dead-letter queue (DLQ) support: build, redact, encrypt, store and replay dead letters for failed records."""
