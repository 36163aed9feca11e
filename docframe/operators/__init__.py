"""Reusable DataFrame operators: lookups, writes, text and vector search,
embeddings, change capture, ledger settlement and parallel ranking."""
