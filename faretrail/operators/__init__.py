"""DataFrame transformations that build a fare history from station names and landed pages."""
