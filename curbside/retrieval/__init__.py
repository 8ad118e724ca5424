"""Batch retrieval-augmented generation (RAG): indexing, search, prompting and answer generation."""
