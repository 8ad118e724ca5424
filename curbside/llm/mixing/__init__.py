"""Sample corpus sources to target weights and distribute them across shuffled shards."""
