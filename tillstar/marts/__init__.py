"""Report tables built from the star schema, and the dashboard views on top of them."""
