"""End-to-end job orchestration: inputs, table write order and result summaries."""
