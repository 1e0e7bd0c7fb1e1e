"""Structured Streaming jobs.

Transactions can arrive weeks late and must not be dropped, so no job uses a watermark. State that
grows with transaction volume is kept in persistent tables rather than in the executor state store.
Each job returns a ``DataStreamWriter``; the caller sets the trigger and starts the query.
"""
