"""Tables maintained by incremental, idempotent loads."""
