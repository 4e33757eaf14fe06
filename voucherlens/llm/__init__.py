"""Operations on text and vectors for building training data."""
