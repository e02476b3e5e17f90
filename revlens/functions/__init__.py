"""Column expressions: text cleaning, tokens and terms, hashes and statuses."""
