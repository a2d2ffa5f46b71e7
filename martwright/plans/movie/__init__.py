"""Movie ratings: staging, dimensions, facts, a mart, a tag snapshot, tests, analyses and models."""
