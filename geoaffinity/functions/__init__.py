"""Column-expression builders: geometry text, tokenizers, text cleaners and seeded draws."""
