"""Test data builders, independent decoders and brute-force reference implementations."""
