"""Fleet metrics computed from events: dashboard panels and in-depth analyses."""
