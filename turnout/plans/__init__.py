"""Multi-step batch jobs. Each job is idempotent and publishes its tables together."""
