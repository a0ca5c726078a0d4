"""Named queries: operators wired from the raw tables to each result."""
