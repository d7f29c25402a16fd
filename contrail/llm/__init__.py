"""Operators that prepare text, pages, embeddings and chats for training
language models. Nothing else in the library imports this subpackage."""
