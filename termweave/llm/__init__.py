"""LLM training data preparation: filtering, deduplication, scoring and token output.

Each operator has its own module and takes and returns DataFrames; ``queries`` applies them to the
standard tables. They require the ``llm`` extra, and nothing else in termweave depends on them.
"""
