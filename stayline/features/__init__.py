"""Feature definitions and the layouts they can be computed in."""
