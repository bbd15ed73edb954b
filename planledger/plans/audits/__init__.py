"""Jobs that audit the live configuration."""
