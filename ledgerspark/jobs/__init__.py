"""Idempotent batch jobs that modify a store. Reruns never duplicate or lose rows."""
