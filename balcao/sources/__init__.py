"""Data sources and storage: the shop's exports and the warehouse."""
