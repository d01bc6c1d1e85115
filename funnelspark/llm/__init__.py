"""Operators for preparing training corpora: filtering, de-duplication, masking, tokenising and packing."""
