"""DataFrame-to-DataFrame building blocks of the curation jobs."""
