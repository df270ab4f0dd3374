"""Idempotent batch jobs that write tables and topics. Rerunning after a failure does not duplicate output."""
