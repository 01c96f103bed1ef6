"""Streaming jobs that update tables as files arrive in the landing zone.

Late records are never dropped, so there are no event-time watermarks. State is stored in warehouse
tables, where it can be queried and isn't tied to a partition count. Every micro-batch is applied
idempotently, so Spark can safely retry it after a failure.
"""
