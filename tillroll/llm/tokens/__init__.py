"""Byte-pair tokenization with the vocabulary of an existing `tokenizer.json` file."""
