"""Full and incremental loads of the raw table, dimensions and facts from flat sale records."""
