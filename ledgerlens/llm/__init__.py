"""Operators that prepare documents, chats and vectors for training language models."""
