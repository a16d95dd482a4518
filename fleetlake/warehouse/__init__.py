"""DataFrame transforms that build a star schema from raw events: staging, dimensions and facts."""
