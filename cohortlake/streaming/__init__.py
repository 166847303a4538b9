"""Continuous ingest of VCF files as they arrive in a landing zone."""
from cohortlake.streaming.awaiting import WaitingRoom

__all__ = ["WaitingRoom"]
