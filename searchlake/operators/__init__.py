"""DataFrame-to-DataFrame operators of the search-performance jobs."""
