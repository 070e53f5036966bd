"""Jobs and queries over a corpus, composed from the operators."""
