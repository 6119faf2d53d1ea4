"""Preparing training text for language models: filtering, near copies, personal data, mixing, packing."""
