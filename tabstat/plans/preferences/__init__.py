"""Predict whether a reader will like a book from labelled opinions, reader attributes and the book catalogue."""
