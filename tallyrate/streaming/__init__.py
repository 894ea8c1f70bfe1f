"""Incremental ingest with Structured Streaming."""

from tallyrate.streaming.landed_charges import (
    landed_charge_result,
    process_batch,
    start_landed_charge_stream,
)

__all__ = ["landed_charge_result", "process_batch", "start_landed_charge_stream"]
