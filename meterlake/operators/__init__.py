"""Generic, skew-resistant DataFrame operators with no usage or billing logic."""
