"""Document filters based on repetition, toxicity or URL."""
