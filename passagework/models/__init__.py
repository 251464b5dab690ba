"""Pluggable components: text extractors, embedding models and language models."""
