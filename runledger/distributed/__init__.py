"""General-purpose distributed operations that stay balanced under key skew."""
