"""Business logic as storage-independent DataFrame transformations."""
