"""Structured Streaming jobs that keep warehouse tables up to date.

Sales may arrive months late and must still be counted, so no job uses a watermark. Each job can be
stopped and restarted at any point without losing or duplicating records.
"""
