"""Scheduled jobs: operators chained into one plan, with results stored idempotently."""
