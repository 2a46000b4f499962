"""Single-step jobs, each a minimal usage example of one operator."""
