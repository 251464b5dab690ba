"""LLM training data preparation: extraction, filtering, deduplication and tokenization.

Every operator takes and returns DataFrames. Columns that it does not read pass through regardless
of name, except that an output column replaces an input column of the same name. Texts are
processed without truncation, as long as each fits in one task's memory.
"""
