"""Structured Streaming jobs. Each run processes all new data since the previous run, then stops.

No job uses a watermark, because rows can arrive days late and must still be included.
"""
