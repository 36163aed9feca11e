"""Column-level helpers: text tokens and edit distance, and document
reshaping (paths, unwind, merge patch)."""
