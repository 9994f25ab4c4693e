"""Preparing text for training language models: filtering, de-duplication, mixing and encoding."""
