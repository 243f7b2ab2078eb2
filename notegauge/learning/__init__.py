"""Models trained on the notes: types, tags, topics and themes."""
