"""Apply order changes to stored tables incrementally, without a full rebuild."""
