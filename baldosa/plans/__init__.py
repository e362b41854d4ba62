"""Jobs of the two domains, each a function of (spark, table folder)."""
