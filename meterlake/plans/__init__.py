"""Business logic as DataFrame transformations. Plans do not read or write lake tables."""
