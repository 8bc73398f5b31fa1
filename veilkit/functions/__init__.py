"""Column expressions: keyed hashes, consistent fakes and text helpers."""
